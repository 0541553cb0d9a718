"""Properties over generated tables: idempotence, type preservation, totals, partition independence."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortkit.operators import chart_data, cleaning, missing
from cohortkit.sources.rules import RangeRule
from compare import row_multiset

SCHEMA = "k string, age int, t double"
RULES = [RangeRule("age", 0, 120), RangeRule("t", 35.0, 43.0)]

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", " b", None]),
        st.one_of(st.none(), st.integers(-50, 200)),
        st.one_of(st.none(), st.floats(20, 50, allow_nan=False), st.just(float("nan"))),
    ),
    max_size=25,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows)
def test_capping_and_dedup_are_idempotent(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    once = cleaning.cap_outliers(df, RULES)
    assert row_multiset(cleaning.cap_outliers(once, RULES).collect()) == row_multiset(once.collect())
    distinct = cleaning.dedup_rows(df)
    assert row_multiset(cleaning.dedup_rows(distinct).collect()) == row_multiset(distinct.collect())


@SETTINGS
@given(rows)
def test_imputation_keeps_types_and_present_values(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    for strategy in ("median", "mean", "mode", "zero"):
        out = missing.impute(df, strategy)
        assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in df.schema]
        before = [r.age for r in df.collect()]
        after = [r.age for r in out.collect()]
        assert all(a == b for a, b in zip(before, after) if a is not None)


@SETTINGS
@given(rows)
def test_crosstab_cells_add_up_to_rows(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    tab = chart_data.pivot_crosstab(df.withColumn("age", df.age.cast("string")), "k", "age")
    cells = sum(sum(v for k, v in r.asDict().items() if k != "k") for r in tab.collect())
    assert cells == len(data)


@SETTINGS
@given(rows)
def test_results_do_not_depend_on_partitioning(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    one = missing.impute_median(cleaning.dedup_rows(df.coalesce(1)))
    many = missing.impute_median(cleaning.dedup_rows(df.repartition(7)))
    assert row_multiset(one.collect()) == row_multiset(many.collect())


@SETTINGS
@given(rows)
def test_medians_equal_the_exact_percentile(spark, data):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(data, SCHEMA).repartition(3)
    got = {r.column_name: r.median for r in missing.medians(df, ["age", "t"]).collect()}
    exact = df.agg(
        F.median("age").alias("age"), F.median(F.nanvl("t", F.lit(None).cast("double"))).alias("t")
    ).first()
    assert got == {c: m for c, m in exact.asDict().items() if m is not None}
