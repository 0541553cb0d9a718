"""The cohort preparation plan.

Raw metadata -> deduplicated -> median-filled -> capped -> age-banded gives the
*processed* cohort, the table every standard report reads. Keeping only records
with a plausible age and a known finding and sex gives the *final* cohort, the
table that is exported.

The order matters and is kept on purpose: medians are taken before capping, so
they include outliers, and ages capped to 0 or 120 then fail the strict validity
test.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit import presets
from cohortkit.functions.columns import column, row_digest
from cohortkit.operators.cleaning import add_age_group, cap_outliers, dedup_rows, recode, validity_filter
from cohortkit.operators.missing import impute_median
from cohortkit.schema import NUMERIC_COLUMNS
from cohortkit.sources.rules import RangeRule, RecodeRule, as_range_rules
from cohortkit.workspace import stored


@dataclass(frozen=True)
class CohortRules:
    """What preparation does: which columns are imputed, how values are capped and banded."""

    ranges: Sequence[RangeRule] = field(default_factory=lambda: as_range_rules(None))
    impute_columns: Sequence[str] = NUMERIC_COLUMNS
    # Category rules applied to the distinct records, before anything is filled.
    recodes: Sequence[RecodeRule] = ()
    age_edges: Sequence[float] = presets.AGE_BAND_EDGES
    age_labels: Sequence[str] = presets.AGE_BAND_LABELS


def distinct_rows_narrow(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Distinct rows of ``raw`` (compared over all columns) projected to ``keep``.

    Rows are compared on the kept columns plus a digest of all other columns, so the
    shuffle carries the digest and the kept columns instead of every column;
    free-text columns a report does not read never cross the network.
    """
    rest = [c for c in raw.columns if c not in set(keep)]
    if not rest:
        return raw.select(*[column(c) for c in keep]).dropDuplicates()
    narrow = raw.select(row_digest(raw.schema, rest).alias("__rest"), *[column(c) for c in keep])
    return narrow.dropDuplicates().drop("__rest")


def prepare_cohort(
    raw: DataFrame, rules: CohortRules | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Build the processed cohort from raw metadata records.

    With ``columns``, only those source columns (plus ``age_group``) are returned and
    only they are imputed and cross the deduplication shuffle; the rows are the same
    as in the full cohort. These narrow rows are stored, since the medians need them
    before the report does. Whole rows are not: their medians come from narrow rows.
    """
    rules = rules or CohortRules()
    impute = [c for c in rules.impute_columns if c in raw.columns]
    if columns is None:
        deduped = recode(dedup_rows(raw), rules.recodes)
        measured = recode(distinct_rows_narrow(raw, impute), rules.recodes)
    else:
        keep = list(dict.fromkeys([*columns, "age"]))  # the age band needs the age
        impute = [c for c in impute if c in keep]
        measured = deduped = recode(stored(distinct_rows_narrow(raw, keep)), rules.recodes)
    filled = impute_median(deduped, impute, measured)
    capped = cap_outliers(filled, rules.ranges)
    banded = add_age_group(capped, edges=rules.age_edges, labels=rules.age_labels)
    if columns is None:
        return banded
    return banded.select(*[column(c) for c in columns], "age_group")


def final_cohort(processed: DataFrame) -> DataFrame:
    """Keep processed records with ``0 < age < 120`` and finding, sex and age present."""
    return validity_filter(processed)


VALIDITY_COLUMNS = tuple(presets.REQUIRED_COLUMNS)


def processed_quality_metrics(raw: DataFrame, rules: CohortRules | None = None) -> Column:
    """Table metrics of the processed cohort's source columns, as one scalar struct.

    ``total_records``, ``duplicate_rows``, ``null_cells`` and ``completeness_percentage``
    (all double) of the processed cohort, computed without moving whole rows:
    preparation only changes the numeric columns, so each row travels as a digest of
    its other columns, their NULL count, and the numeric columns. Duplicates after
    processing (capping can make rows equal) are counted on the digest plus the
    processed numeric values.
    """
    rules = rules or CohortRules()
    impute = [c for c in rules.impute_columns if c in raw.columns]
    ruled = [r.column for r in rules.ranges if r.column in raw.columns]
    changed = list(dict.fromkeys([*impute, *ruled]))
    rest = [c for c in raw.columns if c not in set(changed)]
    rest_nulls = sum([column(c).isNull().cast("int") for c in rest][1:], column(rest[0]).isNull().cast("int")) if rest else F.lit(0)
    narrow = stored(raw.select(
        row_digest(raw.schema, rest).alias("__rest"),
        rest_nulls.alias("__rest_nulls"),
        *[column(c) for c in changed],
    ).dropDuplicates())
    processed = cap_outliers(impute_median(narrow, impute), rules.ranges)
    width = len(raw.columns)
    null_cells = sum([column(c).isNull().cast("long") for c in changed], F.col("__rest_nulls").cast("long"))
    totals = processed.agg(F.count(F.lit(1)).alias("rows"), F.sum(null_cells).alias("nulls"))
    versions = processed.groupBy("__rest", *[column(c) for c in changed]).agg(F.count(F.lit(1)).alias("__n"))
    duplicates = versions.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("d")).scalar()
    rows = F.col("rows")
    nulls = F.coalesce(F.col("nulls"), F.lit(0))
    cells = rows * F.lit(width)
    metrics = totals.select(
        F.struct(
            rows.cast("double").alias("total_records"),
            duplicates.cast("double").alias("duplicate_rows"),
            nulls.cast("double").alias("null_cells"),
            F.try_divide((cells - nulls) * F.lit(100.0), F.when(cells > 0, cells)).alias("completeness_percentage"),
        ).alias("m")
    )
    return metrics.scalar()
