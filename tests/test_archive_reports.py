"""Archive reports against their reference SQL, on the small and the odd table sets."""

import csv
import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from headway.plans import  manifest
from headway.plans.sql import load


# Made-up listings: environment, table, file type, day, hour of day, bytes.
PARSED = [
    ("prod", "bus__trips", "data", 1, 0, 100), ("prod", "bus__trips", "data", 1, 1, 100), ("prod", "bus__trips", "data", 2, 0, 50),
    ("prod", "bus__trips", "data", 20, 0, 70), ("prod", "bus__parse_outcomes", "outcomes", 1, 0, 10),
    ("prod", "bus__parse_outcomes", "outcomes", 1, 3, 10), ("test", "bus__trips", "data", 1, 0, 80), ("test", "tram", "data", 1, 0, 20),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(env, table, kind, dt.date(2024, 1, day), dt.datetime(2024, 1, day, hour), size)
            for env, table, kind, day, hour, size in PARSED]
    return spark.createDataFrame(
        rows, "environment string, table_name string, file_type string, date date, hour timestamp, file_size_bytes long")


def plain(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_names_of_another_shape_have_no_values(spark):
    names = ["t/dt=1/hour=2/f.json", "t/dt=/hour=2/f.json", "t/hour=2/dt=1/f.json", "t/dt=1/f.json", "t/dt=1/hour=2/.json", "x", ""]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    found = [r[0] for r in df.select(manifest.path_values(F.col("name"), ".json", "dt", "hour")).collect()]
    assert found == [["t", "1", "2", "f"]] + [None] * 6
