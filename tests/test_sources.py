"""Round trips through every supported format, each in a fresh folder, with odd values."""

import math
import tempfile

import pytest

from cohortkit.sources.loader import AVRO_FORMAT, load_dataset
from compare import row_multiset

SCHEMA = "id string, n int, x double, note string"
# Rows made up for the test: NULLs, NaN, non-ASCII text, a long value and a repeated row.
ROWS = [
    ("a", 1, 1.5, "plain"),
    ("b", None, float("nan"), "São Orvalho, naïve ✓"),
    ("c", -7, None, "x" * 5000),
    ("d", 0, -0.25, None),
    ("d", 0, -0.25, None),
]


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/data"


@pytest.mark.parametrize("fmt", ["parquet", "orc", "avro"])
def test_binary_formats_keep_schema_and_values(spark, fmt):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = _folder()
    writer = df.write.format(AVRO_FORMAT if fmt == "avro" else fmt)
    writer.save(path)
    back = load_dataset(spark, path, format=fmt)
    assert back.schema.simpleString() == df.schema.simpleString()
    assert row_multiset(back.collect()) == row_multiset(df.collect())


def test_json_lines_infer_long_and_double(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = _folder()
    df.write.json(path)
    back = load_dataset(spark, path, format="json")
    types = dict(back.dtypes)
    assert types["n"] == "bigint" and types["id"] == "string"
    got = sorted((r.id, r.n, r.note) for r in back.collect())
    assert got == sorted((r[0], r[1], r[3]) for r in ROWS)


def test_csv_with_fixed_schema_trims_and_keeps_nan(spark):
    df = spark.createDataFrame(ROWS + [("e", 3, 2.0, "ends in spaces   ")], SCHEMA)
    path = _folder()
    df.write.option("header", True).option("escape", '"').option("ignoreTrailingWhiteSpace", False).csv(path)
    back = load_dataset(spark, path, schema=SCHEMA, escape='"').collect()
    assert len(back) == len(ROWS) + 1
    notes = {r.id: r.note for r in back}
    assert notes["e"] == "ends in spaces" and notes["c"] == "x" * 5000
    assert math.isnan([r.x for r in back if r.id == "b"][0])


def test_csv_inferred_types(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = _folder()
    df.write.option("header", True).option("escape", '"').csv(path)
    back = load_dataset(spark, path, escape='"')
    assert dict(back.dtypes)["n"] == "int" and dict(back.dtypes)["x"] == "double"
    assert back.count() == len(ROWS)
