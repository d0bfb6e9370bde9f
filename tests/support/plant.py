"""Synthetic test data: two tenants and one small sample file per layout."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from gaugeworks import schemas
from gaugeworks.operators.frames import create_local_df
from gaugeworks.quality.rules import QualityRules
from gaugeworks.tenants import TenantProfile, Tenants
from tests.support.frames import make_dataframe
from tests.support.workbooks import workbook

AS_OF = datetime(2024, 6, 1)
RULES = QualityRules(AS_OF)
PROFILES = [
    TenantProfile(
        "WELLS",
        "subsea",
        extensions=[".csv", ".txt", ".xlsx"],
        default_asset="North field",
        default_equipment="Manifold",
        signal_labels={"TEMP_01": "temperature"},
    ),
    TenantProfile(
        "POWER",
        "substation",
        decimal_mark=",",
        tag_mode="prefix",
        first_column_time=True,
        new_tag_type="MEASURE",
        signal_labels={"FREQ": "frequency"},
    ),
]
CONTEXT_RULES = [
    (1, "WELLS", "W-2", "South field", "Well 2", "w2"),
    (2, "POWER", "Y1.TR1", "Yard 1", "Transformer 1", None),
]
# Listed in arrival order.
FILES = {
    "WELLS/single.csv": (
        b"timestamp,value,equipment_name,tagName\n"
        b"2024-01-31T22:00:00-03:00,10.5,W-2,TEMP_01\n"
        b"2024-01-31T20:00:00-03:00,11,W-2,OTHER\n"
        b"2024-01-31T20:30:00-03:00,0,W-2,TEMP_01\n"
        b"2024-01-31T20:40:00-03:00,abc,W-2,TEMP_01\n"
    ),
    "WELLS/may 2024/_wide.csv": (
        b"ts;A;B\n2024-05-01 00:00;1;2\n2024-05-01 00:01;3\n2024-05-02;1;2;3\n"
    ),
    "WELLS/well temp%20.txt": (
        "Unit: none\n\nReg;Data;Hora;Tp;\n;;;°C;\n1;02/03/2024;08:00;21,5;\n2;2/3/24;8:10;0;\nend\n"
    ).encode("latin-1"),
    "WELLS/again.xlsx": workbook(
        [
            ["timestamp", "value", "tagName"],
            ["2024-02-01T01:00:00", 9, "TEMP_01"],
            [45352.5, 8],
        ]
    ),
    "POWER/yard.csv": b"clock;Y1.TR1.freq;Y9.FREQ\n2024-03-01T00:00:00-03:00;60,01;1,0\n",
    "WELLS/ids.csv": b"timestamp,value,asset_id,equipment_id,tag_id\n2024-03-01,0,1,1,1\n",
    "WELLS/broken.xlsx": b"PK\x03\x04 not an archive",
    "WELLS/empty.csv": b"",
    "WELLS/manual.pdf": b"%PDF",
    "STRANGER/data.csv": b"ts,A\n2024-05-01,1\n",
}


def tenants(spark: SparkSession) -> Tenants:
    profiles = [profile.as_record() for profile in PROFILES]
    return Tenants(
        create_local_df(spark, profiles, schemas.TENANT_PROFILES),
        make_dataframe(spark, schemas.CONTEXT_RULES, CONTEXT_RULES),
    )


def land(folder: Path, *file_names: str) -> str:
    """Write the given files (all by default) to a landing folder, with mtimes in arrival order."""
    for file_name in file_names or FILES:
        path = folder / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(FILES[file_name])
        mtime = 1_717_000_000 + list(FILES).index(file_name)
        os.utime(path, (mtime, mtime))
    return str(folder)
