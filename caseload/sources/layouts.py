"""Layouts of the two text inputs, mapping their source columns to the typed columns jobs use."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from caseload.functions.parsing import to_double, to_int


class ColumnError(ValueError):
    """Raised when a required input column is missing or duplicated."""


@dataclass(frozen=True)
class Field:
    """A source column's header, its name in the typed schema, and an optional alias and parser."""

    header: str
    name: str
    alias: str | None = None
    parse: Callable[[str], Column] | None = None

    @property
    def spellings(self) -> list[str]:
        """The accepted header names in lowercase, with the canonical name first."""
        return [header.lower() for header in (self.header, self.alias) if header]


@dataclass(frozen=True)
class Layout:
    """The required columns of a text input."""

    fields: tuple[Field, ...]

    @property
    def headers(self) -> list[str]:
        """The source column names."""
        return [field.header for field in self.fields]

    @property
    def names(self) -> list[str]:
        """The column names in the typed schema."""
        return [field.name for field in self.fields]

    @property
    def raw_schema(self) -> str:
        """The source schema as a DDL string."""
        return ", ".join(f"{header} STRING" for header in self.headers)

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse numeric source columns and apply the typed names. Other columns pass through."""
        parsed = {
            field.header: field.parse(field.header)
            for field in self.fields
            if field.parse
        }
        renames = {
            field.header: field.name
            for field in self.fields
            if field.header != field.name
        }
        return raw_df.withColumns(parsed).withColumnsRenamed(renames)

    def locate(self, header: Sequence[str], source: str) -> list[int]:
        """Return the index of each field in ``header``, matching names case-insensitively."""
        names = [name.lower() for name in header]
        positions, errors = [], []
        for field in self.fields:
            matched = next(
                (candidate for candidate in field.spellings if candidate in names), None
            )
            if names.count(matched) == 1:
                positions.append(names.index(matched))
            else:
                errors.append(
                    f"{field.header} ({'repeated' if matched else 'missing'})"
                )
        if errors:
            raise ColumnError(
                f"{source} must have each required column once: {', '.join(errors)}"
            )
        return positions


# Columns of the patient file and the cause list, in source order.
PATIENTS = Layout(
    (
        Field("patient_birth_date", "birth_date", alias="birthDate"),
        Field("patient_gender", "gender", alias="gender"),
        Field("disease_name", "disease", alias="disease"),
        Field("subgroup_id", "subgroup_id", alias="subgroupId"),
        Field("region", "region"),
        Field("income_level", "income_level", alias="incomeLevel"),
        Field("smoking_status", "smoking_status", alias="smokingStatus"),
        Field("bmi", "bmi", parse=to_double),
        Field("comorbidity", "comorbidity", parse=to_int),
        Field("country", "country"),
    )
)
DISEASE_GROUPS = Layout(
    (
        Field("disease_name", "disease", alias="disease"),
        Field("subgroup_id", "subgroup_id", alias="subgroupId"),
        Field("weight", "weight", parse=to_double),
        Field("cause_description", "cause_description", alias="causeDescription"),
        Field("risk_factor", "risk_factor", alias="riskFactor"),
    )
)
