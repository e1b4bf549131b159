import pyarrow as pa
from pyspark.sql import functions as F

from headway.functions.json_records import json_fields, read_fields

FIELDS = {"id": ("id", "string"), "lat": ("at.lat", "double"), "seq": ("at.seq", "bigint")}
SCHEMA = "id STRING, at STRUCT<lat: STRING, seq: STRING>"
# Made up for the test: records as feeds write them, and some that Arrow's reader can't take or would take for several.
RECORDS = [
    '{"id":"a","at":{"lat":1.25,"seq":3},"more":[1,{"x":null}]}',
    '{"id":"\\u00e9\\n","at":{"lat":7,"seq":null}}',
    '{"id":"a","at":null}',
    "{}",
    '{"id":5,"at":{"lat":"2.5","seq":"4"}}',
    '{"id":"a","at":{"lat":"far","seq":1.5}}',
    '{"id":"a"}{"id":"b"}',
    '{"id":"a",\n"at":{"seq":9}}',
    '{"id":"cut',
    "",
    " ",
    "[1]",
    None,
]


def test_fields_equal_those_of_from_json(spark):
    for records in (RECORDS, RECORDS[:4], RECORDS[4:], RECORDS[:4] * 100 + RECORDS):
        rows = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "i int, record string").coalesce(1)
        slow = F.from_json("record", SCHEMA)
        found = rows.select("i", json_fields(F.col("record"), SCHEMA, FIELDS).alias("r")).select("i", "r.*")
        expected = rows.select("i", slow["id"].alias("id"), slow["at"]["lat"].try_cast("double").alias("lat"),
                               slow["at"]["seq"].try_cast("bigint").alias("seq"))
        assert found.orderBy("i").collect() == expected.orderBy("i").collect()


def test_one_odd_record_leaves_the_others_to_the_fast_reader():
    good = RECORDS[0]
    rest = read_fields(pa.array([good] * 5000 + [RECORDS[4]] + [good] * 5000), FIELDS).field("_rest")
    assert 1 <= len(rest) - rest.null_count <= 64
    assert read_fields(pa.array([], pa.string()), FIELDS).to_pylist() == []
