"""Record layout of imaging-study metadata sheets.

A metadata sheet has 30 columns in a fixed order. The last one has no name in the
source file (it comes from a trailing comma) and is read as ``_c29``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names and types of a metadata sheet, in source order.
METADATA_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("patientid", T.StringType()),
    ("offset", T.IntegerType()),
    ("sex", T.StringType()),
    ("age", T.IntegerType()),
    ("finding", T.StringType()),
    ("RT_PCR_positive", T.StringType()),
    ("survival", T.StringType()),
    ("intubated", T.StringType()),
    ("intubation_present", T.StringType()),
    ("went_icu", T.StringType()),
    ("in_icu", T.StringType()),
    ("needed_supplemental_O2", T.StringType()),
    ("extubated", T.StringType()),
    ("temperature", T.DoubleType()),
    ("pO2_saturation", T.DoubleType()),
    ("leukocyte_count", T.DoubleType()),
    ("neutrophil_count", T.DoubleType()),
    ("lymphocyte_count", T.DoubleType()),
    ("view", T.StringType()),
    ("modality", T.StringType()),
    ("date", T.StringType()),
    ("location", T.StringType()),
    ("folder", T.StringType()),
    ("filename", T.StringType()),
    ("doi", T.StringType()),
    ("url", T.StringType()),
    ("license", T.StringType()),
    ("clinical_notes", T.StringType()),
    ("other_notes", T.StringType()),
    ("_c29", T.StringType()),
)

METADATA_COLUMNS: tuple[str, ...] = tuple(name for name, _ in METADATA_FIELDS)

METADATA_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in METADATA_FIELDS])

# Numeric columns of a sheet: two integers and five measurements.
NUMERIC_COLUMNS: tuple[str, ...] = (
    "offset",
    "age",
    "temperature",
    "pO2_saturation",
    "leukocyte_count",
    "neutrophil_count",
    "lymphocyte_count",
)

# Columns that a range rule may bound, in the order reports list them.
MEASUREMENT_COLUMNS: tuple[str, ...] = (
    "age",
    "temperature",
    "pO2_saturation",
    "leukocyte_count",
    "neutrophil_count",
    "lymphocyte_count",
)


def type_label(dtype: T.DataType) -> str:
    """Spell a Spark type the way PySpark prints it, e.g. ``IntegerType()``."""
    return repr(dtype)


def numeric_columns(schema: T.StructType) -> list[str]:
    """Names of all numeric columns of a schema, in schema order."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.NumericType)]


def floating_columns(schema: T.StructType) -> set[str]:
    """Names of float and double columns, the ones that can hold NaN."""
    return {f.name for f in schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
