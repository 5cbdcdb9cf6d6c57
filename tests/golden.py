"""Synthetic golden dataset, small enough to compute every expected report by hand."""

from __future__ import annotations

from pathlib import Path

from tests.support import HEADER

PATIENTS_CSV = f"""{HEADER}
2006-12-31,Female,Alpha,S1,North,Low,Yes,31.0,1,A
2005-12-31,Female,Alpha,S1,North,Low,Yes,35.0,2,A
1986-01-01,Male,Alpha,S1,North,Low,Yes,30.0,3,A
1985-06-15,Male,Alpha,S1,South,High,No,33.0,1,A
1985-01-01,Male,Alpha,S1,South,High,yes,33.0,1,B
1966-03-03,Female,Alpha,S2,South,Medium,Yes,32.0,0,B
1965-03-03,Male,Alpha,S2,South,High,Yes,30.5,1.0,B
1946-07-07,Female,Alpha,S2,North,Medium,Yes,n/a,2,A
1945-07-07,,Alpha,S9,North,Low,No,22.0,0,A
2030-01-01,Male,Alpha,,,Low,No,24.0,0,A
1970-01-01,Male,Beta,S1,North,Low,Yes,40.0,3,A
1971-01-01,Female,Beta,S1,North,Low,No,20.0,0,A
unknown,Male,Gamma,S1,South,Low,No,20.0,0,B
,Female,Gamma,S1,South,Low,No,20.0,0,B
1990-01-01,Male,,S1,South,Low,No,20.0,0,B
"""

DISEASE_GROUPS_CSV = """disease_name,subgroup_id,weight,cause_description,risk_factor
Alpha,S1,0.625,c1,r1
Alpha,S2,0.25,c2,r2
Alpha,S3,0.0,c3,r3
Beta,S1,1.0,"c4, quoted","r4, quoted"
"""


def write_inputs(folder: Path) -> tuple[str, str]:
    """Write the patient and disease group CSV files and return their paths."""
    (folder / "patients.csv").write_text(PATIENTS_CSV)
    (folder / "disease_groups.csv").write_text(DISEASE_GROUPS_CSV)
    return str(folder / "patients.csv"), str(folder / "disease_groups.csv")
