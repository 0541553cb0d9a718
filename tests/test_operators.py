"""Operator cases worked out by hand: boundaries, NULL and NaN handling, rule order, ties."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cohortkit.functions import age_band, parse_date_text, row_digest, strict_long_date
from cohortkit.operators import aggregates, chart_data, cleaning, missing, profiling
from cohortkit.plans import CohortRules, prepare_cohort
from cohortkit.plans.sql import register_table
from cohortkit.sources.loader import load_dataset
from cohortkit.sources.rules import RangeRule, RecodeRule, value_rules

AGE_RULE = [RangeRule("age", 0.0, 120.0)]


def values(df, col):
    name = df.columns[col] if isinstance(col, int) else col
    return [r[0] for r in df.select(F.col(f"`{name}`")).collect()]


def test_age_bands_edges_and_null(spark):
    df = spark.createDataFrame([(None,), (-1,), (29,), (30,), (59,), (60,)], "age int")
    assert values(df.select(age_band(F.col("age"))), 0) == [None, "Junior", "Junior", "Middle", "Middle", "Senior"]


def test_dedup_completeness_and_duplicates(spark):
    df = spark.createDataFrame([(1, None)] * 3 + [(2, "x")], "a int, b string")
    assert cleaning.dedup_rows(df).count() == 2
    assert profiling.profile_duplicates(df).first()[0] == 2
    assert profiling.profile_completeness(df).first()[0] == pytest.approx(62.5)


def test_range_filter_drops_nulls_and_keeps_bounds(spark):
    df = spark.createDataFrame([(None,), (-1,), (0,), (50,), (120,), (121,)], "age int")
    assert sorted(values(cleaning.range_filter(df, AGE_RULE), "age")) == [0, 50, 120]
    kept = values(cleaning.range_filter(df, AGE_RULE, keep_nulls=True), "age")
    assert None in kept and len(kept) == 4


def test_capping_keeps_nulls_and_counts_outliers(spark):
    df = spark.createDataFrame([(None,), (-1,), (0,), (50,), (120,), (121,)], "age int")
    capped = cleaning.cap_outliers(df, AGE_RULE)
    assert values(capped, "age") == [None, 0, 0, 50, 120, 120]
    assert capped.schema["age"].dataType.simpleString() == "int"
    row = profiling.outlier_counts(df, AGE_RULE).first()
    assert (row.below_count, row.above_count, row.total_count) == (1, 1, 2)
    assert values(cleaning.cap_outliers(capped, AGE_RULE), "age") == values(capped, "age")


def test_capping_sends_nan_to_upper_bound(spark):
    df = spark.createDataFrame([(float("nan"),), (30.0,), (None,)], "t double")
    out = values(cleaning.cap_outliers(df, [RangeRule("t", 35.0, 43.0)]), "t")
    assert out == [43.0, 35.0, None]


def test_validity_filter_after_capping(spark):
    ages = [None, 0, 0, 50, 120, 120]
    df = spark.createDataFrame([(a, "F", "x") for a in ages], "age int, sex string, finding string")
    assert values(cleaning.validity_filter(df), "age") == [50]


def test_recodes_cascade_in_order(spark):
    df = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "c string")
    rules = [RecodeRule("c", "equals", "a", "b"), RecodeRule("c", "equals", "b", "c")]
    assert values(cleaning.recode(df, rules), "c") == ["c", "c", "z", None]
    reversed_rules = [RecodeRule("c", "equals", "b", "c"), RecodeRule("c", "equals", "a", "b")]
    assert values(cleaning.recode(df, reversed_rules), "c") == ["b", "c", "z", None]


def test_predicate_recodes(spark):
    df = spark.createDataFrame([("Pneumonia/Viral/COVID-19",), ("covid-19",), ("Pneumonia/Lipoid",), (None,)], "f string")
    rules = {"f": {(lambda c: c.contains("COVID")): "COVID-19", (lambda c: c.contains("Pneumonia")): "Pneumonia"}}
    assert values(cleaning.recode(df, rules), "f") == ["COVID-19", "covid-19", "Pneumonia", None]


def test_clean_audit_charges_first_failing_rule(spark):
    df = spark.createDataFrame(
        [(1, 200, 50.0), (1, 200, 50.0), (2, 200, 30.0), (3, 50, 30.0), (4, 50, 37.0)], "id int, age int, t double"
    )
    rules = [RangeRule("age", 0, 120), RangeRule("t", 35, 43)]
    cleaned, audit = cleaning.clean_audit(df, rules)
    got = {r.step: (r.step_order, r.rows_in, r.rows_removed) for r in audit.collect()}
    assert got == {
        "dedup": (1, 5, 1),
        "range:age": (2, 4, 2),
        "range:t": (3, 2, 1),
        "recode": (4, 1, 0),
    }
    assert cleaned.count() == 1


def test_filter_audit_empty_table(spark):
    df = spark.createDataFrame([], "age int, sex string, finding string")
    row = cleaning.filter_audit(df).first()
    assert (row.rows_before, row.rows_after, row.rows_removed, row.percent_removed) == (0, 0, 0, None)


def test_drop_sparse_rows(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, 4), (1, None, 3, None), (None, None, None, 4)], "a int, b int, c int, d int"
    )
    assert missing.drop_sparse_rows(df, 0.5).count() == 2
    with pytest.raises(ValueError):
        missing.drop_sparse_rows(df, 1.5)


def test_median_fill_truncates_ints(spark):
    df = spark.createDataFrame([(1, 1.0), (4, 4.0), (None, None)], "i int, d double")
    row = missing.impute_median(df).collect()[2]
    assert (row.i, row.d) == (2, 2.5)
    assert missing.impute_median(df).schema == df.schema


def test_median_fill_of_empty_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "i int")
    assert values(missing.impute_median(df), "i") == [None, None]


def test_mean_fill_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),), (None,)], "d double")
    assert values(missing.impute_mean(df), "d") == [1.0, 3.0, 2.0, 2.0]
    assert profiling.null_counts(df).first().null_count == 1


def test_mode_fill_lets_null_win(spark):
    df = spark.createDataFrame([(5,), (5,), (2,), (2,), (None,), (None,), (None,)], "i int")
    assert values(missing.impute_mode(df), "i") == [5, 5, 2, 2, None, None, None]
    assert values(missing.impute_mode(df, ignore_nulls=True), "i") == [5, 5, 2, 2, 2, 2, 2]


def test_zero_fill_and_unknown_strategy(spark):
    df = spark.createDataFrame([(None, float("nan"), "x")], "i int, d double, s string")
    row = missing.impute_zero(df).first()
    assert (row.i, row.d, row.s) == (0, 0.0, "x")
    with pytest.raises(ValueError):
        missing.handle_missing_values(df, strategy="bogus")


def test_fill_constants_only_replaces_null(spark):
    df = spark.createDataFrame([(None, None), (7, " F")], "age int, sex string")
    out = missing.fill_constants(df, {"age": "50", "sex": "Unknown", "absent": 1}).collect()
    assert [(r.age, r.sex) for r in out] == [(50, "Unknown"), (7, " F")]


def test_numeric_summary_zero_is_not_null(spark):
    df = spark.createDataFrame([(-1, 7), (1, 7)], "a int, b int")
    rows = {r.column_name: r for r in profiling.numeric_summary(df).collect()}
    assert rows["a"].mean == 0.0 and rows["b"].stddev == 0.0


def test_quality_report_of_empty_table(spark):
    df = spark.createDataFrame([], "a int, b string")
    rows = profiling.quality_report(df).collect()
    assert len(rows) == 2
    assert all(r.total_records == 0 and r.duplicate_rows == 0 and r.completeness_percentage is None for r in rows)


def test_long_date_preset_and_patterns(spark):
    texts = ["July 04, 2011", "July 4, 2011", "Jul 14, 2011", "2011", "February 30, 2011", "july 04, 2011"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    parsed = values(df.select(strict_long_date(F.col("d"))), 0)
    assert [p is not None for p in parsed] == [True, False, False, False, False, False]
    loose = values(df.select(parse_date_text(F.col("d"), ["MMMM d, yyyy"])), 0)
    assert [p is not None for p in loose][:2] == [True, True]


def test_top_ages_break_ties_by_smaller_age(spark):
    df = spark.createDataFrame([("f", a) for a in (40, 40, 30, 20, 10)], "finding string, age int")
    out = [(r.age, r.patient_count) for r in aggregates.top_values_per_group(df, "finding", "age", 3).collect()]
    assert out == [(40, 2), (10, 1), (20, 1)]


def test_pivot_crosstab_with_null_and_dotted_labels(spark):
    df = spark.createDataFrame([("r", "a.b"), ("r", None), ("s", "z")], "k string, v string")
    rows = {r["k"]: r.asDict() for r in chart_data.pivot_crosstab(df, "k", "v").collect()}
    assert (rows["r"]["null"], rows["r"]["a.b"], rows["r"]["z"]) == (1, 1, 0)
    assert (rows["s"]["null"], rows["s"]["a.b"], rows["s"]["z"]) == (0, 0, 1)


def test_pivot_crosstab_can_be_written_whatever_the_labels(spark, tmp_path):
    labels = ["COVID-19", "covid-19", None, "null", "K"]
    df = spark.createDataFrame([("r", v) for n, v in enumerate(labels, 1) for _ in range(n)], "k string, v string")
    chart_data.pivot_crosstab(df, "k", "v").write.parquet(str(tmp_path / "tab"))
    row = spark.read.parquet(str(tmp_path / "tab")).first().asDict()
    assert row == {"k": "r", "COVID-19": 1, "K_2": 5, "covid-19_2": 2, "null": 4, "null_2": 3}


def test_constant_column_over_several_partitions(spark):
    df = spark.range(147).repartition(3).selectExpr("1.1D AS a", "cast(id AS double) AS b")
    assert chart_data.correlation_matrix(df, ["a", "b"]).first()["corr"] is None
    assert profiling.numeric_summary(df).where("column_name = 'a'").first().stddev == 0.0


def test_rows_a_microsecond_apart_are_different(spark):
    df = spark.sql("SELECT timestamp'2024-01-01 00:00:00.000001' AS t UNION ALL SELECT timestamp'2024-01-01 00:00:00.000002'")
    assert df.select(row_digest(df.schema)).distinct().count() == 2


def test_sparse_row_at_the_threshold_stays(spark):
    df = spark.range(1).selectExpr(*[f"{'NULL' if i < 29 else 1} AS c{i}" for i in range(100)])
    assert missing.drop_sparse_rows(df, 0.29).count() == 1


def test_more_than_a_thousand_rules(spark):
    table = spark.range(1001).selectExpr("id AS rule_id", "'c' AS column_name", "'v' || id AS raw_value", "if(id = 1000, NULL, 'same') AS standard_value")
    df = spark.createDataFrame([("v0",), ("v999",), ("v1000",), ("other",)], "c string")
    assert [r.c for r in cleaning.recode(df, value_rules(table)).collect()] == ["same", "same", None, "other"]


def test_cohort_recodes_before_it_fills(spark):
    raw = spark.createDataFrame([("COVID", 10), ("COVID", 10), ("COVID-19", 10), ("x", None)], "finding string, age int")
    rules = CohortRules(recodes=[RecodeRule("finding", "equals", "COVID", "COVID-19")])
    found = sorted((r.finding, r.age) for r in prepare_cohort(raw, rules, ["finding", "age"]).collect())
    assert found == [("COVID-19", 10), ("COVID-19", 10), ("x", 10)]


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    row = chart_data.correlation_matrix(df, ["a", "b"]).first()
    assert (row.pair_rows, row.corr) == (2, None)


def test_top_k_and_bar_labels(spark):
    df = spark.createDataFrame([("x",)] * 1234 + [("y",)] * 2 + [(None,)] * 2, "f string")
    rows = chart_data.bar_series(df, "f", 2).collect()
    assert [(r.f, r.patient_count, r.label) for r in rows] == [("x", 1234, "1,234"), ("y", 2, "2")]


def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_modes(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "s.csv")
    _write(path, "id,n,note\n1,5,ok   \n2,x,bad\n3,7.0,frac\n4,9\n")
    schema = "id string, n int, note string"
    permissive = load_dataset(spark, path, schema=schema).collect()
    assert len(permissive) == 4 and permissive[0].note == "ok"
    assert [r.n for r in permissive][:3] == [5, None, None]
    dropped = load_dataset(spark, path, schema=schema, mode="DROPMALFORMED").collect()
    assert [r.id for r in dropped] == ["1"]
    with pytest.raises(Exception):
        load_dataset(spark, path, schema=schema, mode="FAILFAST").collect()


def test_csv_quoted_newline(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "q.csv")
    _write(path, 'id,note\n1,"two\nlines"\n')
    assert load_dataset(spark, path, schema="id string, note string").count() == 2
    assert load_dataset(spark, path, schema="id string, note string", multiLine=True).count() == 1


def test_error_paths(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(FileNotFoundError):
        load_dataset(spark, "/nonexistent/folder/table.csv")
    with pytest.raises(ValueError):
        load_dataset(spark, "/tmp", format="xls")
    register_table(df, "cohortkit_test_view")
    with pytest.raises(AnalysisException):
        register_table(df, "cohortkit_test_view", replace=False)


def test_medians_match_hand_values(spark):
    df = spark.createDataFrame(
        [(1, 1.0), (4, float("nan")), (None, 4.0), (4, None), (-3, 2.0)], "i int, d double"
    )
    got = {r.column_name: r.median for r in missing.medians(df).collect()}
    assert got == {"i": 2.5, "d": 2.0}
    filled = missing.impute(df, "median").collect()
    assert [(r.i, r.d) for r in filled] == [(1, 1.0), (4, 2.0), (2, 4.0), (4, 2.0), (-3, 2.0)]


def test_cohort_medians_are_those_of_the_distinct_rows(spark):
    from cohortkit.plans.cohort import CohortRules, prepare_cohort

    raw = spark.createDataFrame(
        [("a", 10, "x"), ("a", 10, "x"), ("a", 10, "x"), ("b", 30, "x"), ("b", 40, "y"), ("c", None, "z")],
        "finding string, age int, note string",
    )
    for columns in (None, ["finding", "age"]):
        cohort = prepare_cohort(raw, CohortRules(), columns)
        assert sorted((r.finding, r.age) for r in cohort.collect()) == [("a", 10), ("b", 30), ("b", 40), ("c", 30)]
        assert "percentile" not in cohort._jdf.queryExecution().toString()


def test_reports_handle_awkward_column_names(spark):
    from pyspark.sql import types as T

    odd = "back\\slash"
    schema = T.StructType(
        [
            T.StructField("it's", T.IntegerType()),
            T.StructField("a.b", T.DoubleType()),
            T.StructField(odd, T.StringType()),
        ]
    )
    df = spark.createDataFrame([(None, 1.0, "x"), (2, None, None)], schema)
    nulls = {r.column_name: r.null_count for r in profiling.null_counts(df).collect()}
    assert nulls == {"it's": 1, "a.b": 1, odd: 1}
    report = {r.column_name: r for r in profiling.quality_report(df).collect()}
    assert report["it's"].mean == 2.0 and report["a.b"].column_type == "DoubleType()"
    assert {r.column_name for r in profiling.numeric_summary(df).collect()} == {"it's", "a.b"}


def test_flags_standardize_and_keep_unrecognised_values(spark):
    df = spark.createDataFrame([(" Yes ",), ("n",), ("Unknown",), ("maybe",), (None,), ("Y",)], "f string")
    assert values(cleaning.standardize_flags(df, ["f", "absent"]), "f") == ["Y", "N", None, "maybe", None, "Y"]


def test_execute_query_limits(spark):
    from cohortkit.plans.sql import execute_query

    register_table(spark.createDataFrame([(i,) for i in range(5)], "a int"), "cohortkit_limit_view")
    sql = "SELECT a FROM cohortkit_limit_view"
    assert execute_query(spark, sql).count() == 5
    assert execute_query(spark, sql, limit=2).count() == 2
    assert execute_query(spark, sql, limit=0).count() == 0
    assert execute_query(spark, "SELECT a FROM cohortkit_limit_view WHERE a > :low", args={"low": 2}).count() == 2
    with pytest.raises(ValueError):
        execute_query(spark, sql, limit=-1)


def test_positions_are_dense_and_follow_the_order(spark):
    from cohortkit.operators.ordering import sort_with_positions

    rows = [("b" if i % 3 else None, i % 7) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(6)
    out = sort_with_positions(df, [F.col("k").asc_nulls_last(), F.col("v").desc()], "pos").collect()
    assert sorted(r.pos for r in out) == list(range(1, 201))
    ordered = [(r.k, r.v) for r in sorted(out, key=lambda r: r.pos)]
    expected = sorted(rows, key=lambda t: (t[0] is None, t[0] or "", -t[1]))
    assert ordered == expected


def test_rule_tables_reject_unknown_kinds(spark):
    from cohortkit.sources.rules import RecodeRule, fill_rules

    bad_fill = spark.createDataFrame([("age", "50", "timestamp")], "column_name string, fill_value string, value_type string")
    with pytest.raises(ValueError):
        fill_rules(bad_fill)
    good = fill_rules(spark.createDataFrame([("age", "50", "int"), ("sex", "Unknown", "string")], "column_name string, fill_value string, value_type string"))
    assert good == {"age": 50, "sex": "Unknown"}
    df = spark.createDataFrame([("a",)], "c string")
    with pytest.raises(ValueError):
        cleaning.recode(df, [RecodeRule("c", "regex", "a", "b")])


def test_empty_columns_give_null_quantiles_and_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(None, 1.0), (None, float("nan")), (None, 2.0)], "i int, d double")
    q = {r.column_name: r for r in profiling.approx_quantiles(df, ["i", "d"]).collect()}
    assert (q["i"].p25, q["i"].p50, q["i"].p75) == (None, None, None)
    assert q["d"].p50 in (1.0, 2.0)
    complete = spark.createDataFrame([(1, 1.0), (2, float("nan")), (None, 3.0)], "i int, d double")
    assert [r.i for r in missing.drop_incomplete_rows(complete).collect()] == [1]


def test_shares_sum_to_one_hundred_with_a_null_group(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    rows = {r.k: (r["count"], r.percent) for r in aggregates.group_share(df, "k").collect()}
    assert rows == {"a": (2, 50.0), None: (1, 25.0), "b": (1, 25.0)}
    assert sum(p for _, p in rows.values()) == pytest.approx(100.0)


def test_pipeline_without_strategy_only_fills_constants(spark):
    df = spark.createDataFrame([(None, None, None), (3, "F", None)], "age int, sex string, t double")
    out = missing.handle_missing_values(df, strategy=None, fill_values={"age": 50, "sex": "Unknown"}).collect()
    assert [(r.age, r.sex, r.t) for r in out] == [(50, "Unknown", None), (3, "F", None)]
