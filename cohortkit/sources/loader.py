"""Reading datasets in the formats a study team receives: CSV, Parquet, JSON, ORC and Avro."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortkit.functions.columns import column, trim_trailing_space

# Avro ships as an external module; its class name resolves where the short name may not.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_FORMATS = {"csv", "parquet", "json", "orc", "avro"}
_CSV_MODES = {"PERMISSIVE", "DROPMALFORMED", "FAILFAST"}


def _is_missing_path(err: AnalysisException) -> bool:
    cond = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    return cond.startswith("PATH_NOT_FOUND") or "Path does not exist" in str(err)


def load_dataset(
    spark: SparkSession,
    path: str | list[str],
    format: str = "csv",
    header: bool = True,
    infer_schema: bool = True,
    schema: T.StructType | str | None = None,
    mode: str = "PERMISSIVE",
    trim_trailing: bool = True,
    **options,
) -> DataFrame:
    """Read a dataset.

    CSV binds an explicit ``schema`` by position (header names are ignored) and then
    skips inference; without one it infers types from the data. Trailing white space
    of CSV text fields is dropped, inside quotes too, and a field left empty is NULL
    (``trim_trailing=False`` keeps text as the reader returns it). ``mode`` decides what happens to malformed CSV or JSON
    records: ``PERMISSIVE`` sets bad fields to NULL, ``DROPMALFORMED`` drops the record
    and ``FAILFAST`` fails the job. Paths may be globs or URIs; Spark resolves them.

    Raises ``ValueError`` for an unknown format or mode and ``FileNotFoundError``
    when no file matches.
    """
    fmt = format.lower()
    if fmt not in _FORMATS:
        raise ValueError(f"unsupported format {format!r}; use one of {sorted(_FORMATS)}")
    if mode.upper() not in _CSV_MODES:
        raise ValueError(f"unsupported mode {mode!r}; use one of {sorted(_CSV_MODES)}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", header).option("mode", mode.upper())
        reader = reader.option("ignoreTrailingWhiteSpace", True).option("nanValue", "NaN")
        if schema is None:
            reader = reader.option("inferSchema", infer_schema)
        else:
            reader = reader.option("enforceSchema", True)
    elif fmt == "json":
        reader = reader.option("mode", mode.upper())
    reader = reader.options(**options)
    try:
        if fmt == "avro":
            return reader.format(AVRO_FORMAT).load(path)
        df = reader.format(fmt).load(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            raise FileNotFoundError(str(path)) from err
        raise
    if fmt == "csv" and trim_trailing:
        corrupt = options.get("columnNameOfCorruptRecord")
        texts = {
            f.name: trim_trailing_space(column(f.name))
            for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name != corrupt
        }
        df = df.withColumns(texts) if texts else df
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<name>.parquet`` of a data folder."""
    return load_dataset(spark, os.path.join(data_dir, f"{name}.parquet"), format="parquet")
