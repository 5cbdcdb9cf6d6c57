"""Small synthetic tables covering edge cases: ties, duplicates, nulls and malformed values."""

from __future__ import annotations

import csv
import io
from random import Random

from caseload.sources.layouts import PATIENTS
from tests.support import HEADER, cause, delivery, patient, update

DISEASES = [
    *["Alpha"] * 12,
    *["Béta, late"] * 4,
    *[
        "Be\u0301ta, late",
        "alpha",
        "Alpha ",
        "Alpah",
        "Gam'ma/2",
        'Del"ta\\',
        "",
        " ",
        None,
        None,
    ],
    *["\uff21", "\U0001d538", "n" * 2_100, "__HIVE_DEFAULT_PARTITION__"],
]
BIRTH_DATES = [
    *[
        "1980/05/17",
        "19800517",
        "17-05-1980",
        " 1980-05-17",
        "1980",
        "1980-99-99",
        "2030-01-01",
    ],
    *[
        "+1990-01-01",
        "-1990",
        "1980.5",
        "01980-01-01",
        "1e3",
        "NaN",
        "12.5",
        "9999999999",
        "-0.5",
    ],
    *[
        "1905-01-01",
        "1904-01-01",
        "1925-01-01",
        "1926-01-01",
        "2025-01-01",
        "unknown",
        "",
        None,
    ],
]
BMIS = [
    *[
        "30",
        "30.0",
        "NaN",
        "Infinity",
        "-Infinity",
        " 31.5 ",
        "\t33\n",
        "3.2e1",
        "+35",
        ".5",
    ],
    *["40.", "10", "80", "999", "-1", "0", "-0", "27,4", "n/a", "1e", ".", "", None],
]
COUNTS = [
    *[
        "1.0",
        "1.9",
        "1.",
        ".5",
        "-.5",
        "+3",
        "-1",
        " 2 ",
        "0.99999999999999999999",
        "20",
        "21",
    ],
    *[
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "1e1",
        "1 .5",
        "x",
        "+",
        ".",
        "",
        None,
    ],
]
SUBGROUPS = ["S1", "S1", "S1", "S2", "S2", "S3", "s1", "", None]
FACTORS = [
    "Dust",
    " dust , Ash",
    "ASH,,ash",
    "Soot,Élan",
    "élan ",
    "Mould\t",
    ",",
    "",
    None,
]


def random_patient(rng: Random) -> dict:
    def maybe_edge_case(typical: object, edge_cases: list) -> object:
        return typical if rng.random() < 0.8 else rng.choice(edge_cases)

    return patient(
        rng.choice(DISEASES),
        birth_date=maybe_edge_case(f"{rng.randint(1935, 2024)}-06-01", BIRTH_DATES),
        gender=maybe_edge_case(rng.choice(["Female", "Male"]), ["f", "", None]),
        subgroup_id=rng.choice(SUBGROUPS),
        region=maybe_edge_case(
            rng.choice(["North", "South"]), ["north", " East", "a\r\nb", "#1", None]
        ),
        income_level=maybe_edge_case(rng.choice(["Low", "High"]), ["Medium", "", None]),
        smoking_status=maybe_edge_case(
            rng.choice(["Yes", "Yes", "No"]), ["yes", "Yes ", "Former", None]
        ),
        bmi=maybe_edge_case(rng.randint(80, 170) / 4, BMIS),
        comorbidity=maybe_edge_case(rng.randint(0, 3), COUNTS),
        country=maybe_edge_case(rng.choice(["A", "B"]), ["C, Outer", "a", "", None]),
    )


def random_updates(rng: Random, num_updates: int, num_patients: int) -> list[dict]:
    """Generate a feed with ties, late arrivals and duplicates; one patient has a third of the rows."""
    rows = []
    for update_id in rng.sample(range(-num_updates, num_updates), num_updates):
        recorded = rng.choice([rng.randint(-40, 100), rng.randint(56, 60), 300])
        rows.append(
            update(
                update_id,
                rng.choice([0] * 5 + [None] + [rng.randrange(num_patients)] * 9),
                rng.choice([recorded] * 19 + [None]),
                random_patient(rng),
                rng.choice(["add"] * 5 + ["change"] * 3 + ["remove", "Remove", None]),
                recorded + rng.choice([0, 0, 0.5, -1, 7, 7.00001, 30]),
            )
        )
    return rows + rng.choices(rows, k=num_updates // 10)


def random_file(rng: Random) -> str:
    fields = rng.sample(PATIENTS.fields, 10)
    names = [
        rng.choice([f.header, f.header.upper(), f.alias or f.header]) for f in fields
    ]
    header = rng.choice(
        [names] * 6 + [[*names, "note"], names[1:], [*names, "BMI"], [" bmi"]]
    )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(rng.choice(["", "", "\ufeff", "\ufeff \r\n\n"]))
    writer.writerow(header)
    for _ in range(rng.choice([0, 3, 12])):
        row = random_patient(rng)
        values = [
            (row[field.header] or "").replace("\r", "").replace("\n", "")
            for field in fields
        ]
        writer.writerow(rng.choice([values] * 5 + [values[:4], [*values, "x", ""]]))
        buffer.write(rng.choice(["", "", "", "\n", "  \r\n"]))
    return buffer.getvalue().removesuffix(rng.choice(["", "\r\n"]))


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    patients = [random_patient(rng) for _ in range(900)]
    weights = [
        "0.5",
        "0.25",
        " .1 ",
        "1",
        "0",
        "-0.2",
        "1.5",
        "2e-1",
        "NaN",
        "35%",
        "",
        None,
    ]
    diseases = [
        "Alpha",
        "Béta, late",
        "ALPHA",
        "Gam'ma/2",
        "Unseen",
        "Al",
        "",
        "n" * 2_099,
        None,
    ]
    file_contents = [
        None,
        "",
        " \n",
        "\ufeff",
        HEADER,
        HEADER.replace(",", ";") + "\n1;2",
    ]
    file_contents += [random_file(rng) for _ in range(40)]
    subgroup_ids = ["S1", "S2", "S3", "S4", None]
    return {
        "patients": patients + rng.choices(patients[:30], k=100),
        "disease_groups": [
            cause(
                disease,
                subgroup_id,
                rng.choice(weights),
                'a "b", c',
                rng.choice(FACTORS),
            )
            for disease in diseases
            for subgroup_id in ["S1", *rng.choices([*SUBGROUPS, "S9"], k=4)]
        ],
        "patient_updates": random_updates(rng, 600, 150),
        "patient_files": [
            delivery(file_id, text, f"clinic-{rng.randrange(15)}.csv", rng.randrange(6))
            for file_id, text in enumerate(file_contents)
        ],
        "disease_catalog": [
            dict(
                disease_id=n,
                subgrp_id=rng.choice(subgroup_ids),
                disease_name=rng.choice(diseases),
            )
            for n in range(30)
        ],
        "subgroup_costs": [
            {"subgrp_id": subgroup_id, "cost": cost, "group_ids": group_ids}
            for subgroup_id, cost, group_ids in [
                ("S1", 100, "G1, G2,G1"),
                ("S1", 100, "G1, G2,G1"),
                ("S1", 2**31 - 1, " , "),
                ("S2", 2**31 - 1, None),
                ("S3", None, "G3"),
                ("S3", -5, "g1,,G2 "),
                ("S8", 7, "G8"),
                (None, 9, "G9"),
            ]
        ],
    }
