"""Reusable column expressions.

Everything here compiles to native Catalyst expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit import presets

# ASCII white space a CSV reader drops at the end of a field.
_TRAILING_SPACE = " \t\r\n\f\u000b"

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^(NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))$"


def column(name: str) -> Column:
    """Reference a column by its exact name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def sql_text(value: str) -> str:
    """A Spark SQL string literal for ``value``, quotes and backslashes escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def nan_to_null(c: Column, dtype: T.DataType | None = None) -> Column:
    """Turn NaN into NULL for float and double values; other types pass through."""
    if dtype is not None and not isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c
    return F.nanvl(c, F.lit(None).cast(dtype or T.DoubleType()))


def _bound(value: float, dtype: T.DataType, lower: bool) -> Column:
    if isinstance(dtype, T.IntegralType):
        edge = math.ceil(value) if lower else math.floor(value)
        return F.lit(int(edge)).cast(dtype)
    return F.lit(value).cast(dtype)


def clamp(c: Column, lower: float, upper: float, dtype: T.DataType) -> Column:
    """Clamp into ``[lower, upper]``; NULL stays NULL and NaN, the largest double, becomes ``upper``.

    Integer columns use the integer bounds inside the range. ``least(greatest())`` is
    avoided on purpose: it would turn NULL into a bound.
    """
    lo = _bound(lower, dtype, lower=True)
    hi = _bound(upper, dtype, lower=False)
    return F.when(c < lo, lo).when(c > hi, hi).otherwise(c)


def age_band(
    age: Column,
    edges: Sequence[float] = presets.AGE_BAND_EDGES,
    labels: Sequence[str] = presets.AGE_BAND_LABELS,
) -> Column:
    """Label an age by band: below the first edge the first label, and so on; NULL stays NULL."""
    if len(labels) != len(edges) + 1:
        raise ValueError("age bands need one more label than edges")
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(age < edge, label) if expr is None else expr.when(age < edge, label)
    last = age.isNotNull()
    return F.when(last, labels[-1]) if expr is None else expr.when(last, labels[-1])


def strict_long_date(text: Column) -> Column:
    """Parse ``March 05, 2020``: full English month name, two-digit day, four-digit year.

    The pattern check comes first because Spark's ``MMMM`` parser ignores case; an
    impossible date such as ``February 30, 2020`` gives NULL.
    """
    months = "|".join(presets.MONTH_NAMES)
    shape = text.rlike(rf"^({months}) [0-9]{{2}}, [0-9]{{4}}$")
    return F.when(shape, F.try_to_date(text, presets.LONG_DATE_PATTERN))


def parse_date_text(text: Column, patterns: Sequence[str]) -> Column:
    """The first of several datetime patterns that parses the text, else NULL."""
    return F.coalesce(*[F.try_to_date(text, p) for p in patterns])


def strict_iso_date(text: Column) -> Column:
    """Parse ``2020-03-05`` only: four-digit year, two-digit month and day, a real date."""
    shape = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shape, F.try_to_date(text, "yyyy-MM-dd"))


def study_month(text: Column) -> tuple[Column, Column]:
    """Year and month of a date in any of its spellings, else NULL.

    Read are ``March 5, 2020``, ``Mar 05, 2020``, ``2020-03-05``, ``03/05/2020`` (month first),
    ``March 2020`` and ``2020``, which has no month. A complete date must exist in the calendar.
    """
    short = [m[:3] for m in presets.MONTH_NAMES]
    named = rf"^({'|'.join([*presets.MONTH_NAMES, *short])})(?: ([0-9]{{1,2}}),)? ([0-9]{{4}})\z"
    name, day, year = (F.regexp_extract(text, named, k) for k in (1, 2, 3))
    month = F.array_position(F.array(*map(F.lit, short)), F.substring(name, 1, 3)).cast("int")
    complete = (F.when(day != "", F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0")))
                .when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2)))
                .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text))
    date = F.try_to_date(complete, "yyyy-MM-dd")
    only_month = (name != "") & (day == "")
    return (F.when(only_month, year.try_cast("int")).when(text.rlike(r"^[0-9]{4}\z"), text.try_cast("int")).otherwise(F.year(date)),
            F.when(only_month, month).otherwise(F.month(date)))


def country_of(location: Column) -> Column:
    """The country of a location: its part after the last comma, without spaces around it; NULL if empty."""
    country = F.trim(F.substring_index(location, ",", -1))
    return F.when(country != "", country)


def trim_trailing_space(text: Column) -> Column:
    """Drop trailing ASCII white space; an empty result becomes NULL."""
    trimmed = F.rtrim(text, F.lit(_TRAILING_SPACE))
    return F.when(trimmed != "", trimmed)


def is_integer_text(text: Column) -> Column:
    """True for an optional sign followed by digits (``45.0``, ``45y`` and ``unknown`` fail)."""
    return text.rlike(_INTEGER_TEXT)


def is_decimal_text(text: Column) -> Column:
    """True for a plain decimal number, optionally signed, or ``NaN``."""
    return text.rlike(_DECIMAL_TEXT)


def _canonical(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # -0.0 and 0.0 are the same value for grouping; make them print the same.
        return F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c)
    return c


# JSON drops what is below a millisecond unless the formats ask for it.
_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_digest(schema: T.StructType, names: Sequence[str] | None = None) -> Column:
    """A 256-bit digest of whole rows, equal for rows equal in every column.

    NULL equals NULL and NaN equals NaN, as in ``dropDuplicates``. The row is
    serialised as JSON (fields in schema order, text escaped, doubles in their exact
    shortest form), which tells any two different rows apart, then hashed with
    SHA-256. Comparing digests instead of rows lets a shuffle move 32 bytes per row
    rather than the row, which matters for wide rows with free text. A false match
    needs a SHA-256 collision.
    """
    wanted = list(names) if names is not None else [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    fields = [_canonical(column(n), types[n]).alias(f"c{i}") for i, n in enumerate(wanted)]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields), _EXACT_TIMES), 256))
