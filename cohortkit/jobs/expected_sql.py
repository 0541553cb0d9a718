"""Reference SQL for the jobs, written for DuckDB over the same Parquet tables.

Each constant states, in plain SQL over views named like the tables, what one job
returns; the test suite runs it in DuckDB and compares the rows with the Spark job.
Jobs whose results depend on the writer, on sketches or on streaming have no entry.
"""

from __future__ import annotations

from cohortkit.schema import METADATA_COLUMNS, METADATA_FIELDS, NUMERIC_COLUMNS

_DOUBLE_COLUMNS = [n for n, t in METADATA_FIELDS if t.typeName() == "double"]
_INT_COLUMNS = [n for n, t in METADATA_FIELDS if t.typeName() == "integer"]


def _guard_count_if(sql: str) -> str:
    """Wrap every ``count_if`` condition in ``COALESCE(cond, FALSE)``.

    DuckDB's ``count_if`` is NULL when every condition of a group is NULL; the jobs
    count those groups as 0.
    """
    out, i = [], 0
    while True:
        j = sql.find("count_if(", i)
        if j < 0:
            out.append(sql[i:])
            return "".join(out)
        start = j + len("count_if(")
        depth, k = 1, start
        while depth:
            if sql[k] == "(":
                depth += 1
            elif sql[k] == ")":
                depth -= 1
            k += 1
        inner = _guard_count_if(sql[start : k - 1])
        out.append(sql[i:j] + f"count_if(COALESCE({inner}, FALSE))")
        i = k


def _q(name: str) -> str:
    return '"' + name + '"'


def _cols(names=METADATA_COLUMNS) -> str:
    return ", ".join(_q(c) for c in names)


def _clean(name: str) -> str:
    """NaN as NULL for a double column."""
    if name in _DOUBLE_COLUMNS:
        return f"CASE WHEN isnan({_q(name)}) THEN NULL ELSE {_q(name)} END"
    return _q(name)


def _bound(column: str, which: str) -> str:
    return f"(SELECT {which} FROM range_rules WHERE column_name = '{column}')"


def _int_bound(column: str, which: str) -> str:
    fn = "ceil" if which == "lower_bound" else "floor"
    return f"CAST({fn}({_bound(column, which)}) AS INTEGER)"


def _clamp(column: str, value: str) -> str:
    if column in _INT_COLUMNS:
        lo, hi = _int_bound(column, "lower_bound"), _int_bound(column, "upper_bound")
    else:
        lo, hi = _bound(column, "lower_bound"), _bound(column, "upper_bound")
    return f"CASE WHEN {value} < {lo} THEN {lo} WHEN {value} > {hi} THEN {hi} ELSE {value} END"


def _ruled(column: str) -> str:
    return f"EXISTS (SELECT 1 FROM range_rules WHERE column_name = '{column}')"


def _median_fill(source: str, stats_name: str) -> tuple[str, str]:
    """A stats CTE over ``source`` and the projection filling NULL/NaN with exact medians."""
    stats = ", ".join(f"median({_clean(c)}) AS m_{c}" for c in NUMERIC_COLUMNS)
    stats_cte = f"{stats_name} AS (SELECT {stats} FROM {source})"
    parts = []
    for c in METADATA_COLUMNS:
        if c in NUMERIC_COLUMNS:
            stat = f"(SELECT m_{c} FROM {stats_name})"
            fill = f"CAST(trunc({stat}) AS INTEGER)" if c in _INT_COLUMNS else stat
            parts.append(f"COALESCE({_clean(c)}, {fill}) AS {_q(c)}")
        else:
            parts.append(_q(c))
    return stats_cte, ", ".join(parts)


def _capped_projection() -> str:
    parts = []
    for c in METADATA_COLUMNS:
        if c in ("age", "temperature", "pO2_saturation", "leukocyte_count", "neutrophil_count", "lymphocyte_count"):
            parts.append(f"CASE WHEN {_ruled(c)} THEN {_clamp(c, _q(c))} ELSE {_q(c)} END AS {_q(c)}")
        else:
            parts.append(_q(c))
    return ", ".join(parts)


_AGE_GROUP = (
    "CASE WHEN age < 30 THEN 'Junior' WHEN age < 60 THEN 'Middle' "
    "WHEN age IS NOT NULL THEN 'Senior' END"
)

_stats, _filled = _median_fill("dedup", "med")

# The processed cohort as CTEs: dedup, exact-median fill, capping, age band.
PROCESSED_COHORT_CTE = f"""
WITH dedup AS (SELECT DISTINCT * FROM xray_metadata),
{_stats},
filled AS (SELECT {_filled} FROM dedup),
capped AS (SELECT {_capped_projection()} FROM filled),
processed AS (SELECT *, {_AGE_GROUP} AS age_group FROM capped),
final AS (
  SELECT * FROM processed
  WHERE age > 0 AND age < 120 AND finding IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
)
"""

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_LONG_DATE = (
    f"CASE WHEN regexp_full_match(\"date\", '({_MONTHS}) [0-9]{{2}}, [0-9]{{4}}') "
    "THEN CAST(try_strptime(\"date\", '%B %d, %Y') AS DATE) END"
)
_ISO_DATE = (
    "CASE WHEN regexp_full_match(\"date\", '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(\"date\", '%Y-%m-%d') AS DATE) END"
)

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM xray_metadata"

RANGE_FILTER_SQL = "SELECT * FROM xray_metadata WHERE " + " AND ".join(
    f"(NOT {_ruled(c)} OR {_q(c)} BETWEEN {_bound(c, 'lower_bound')} AND {_bound(c, 'upper_bound')})"
    for c in ("age", "temperature", "pO2_saturation", "leukocyte_count", "neutrophil_count", "lymphocyte_count")
)


def _recode_sql(rule_filter: str) -> str:
    out = ", ".join("w.val AS finding" if c == "finding" else f"b.{_q(c)}" for c in METADATA_COLUMNS)
    return f"""
WITH RECURSIVE rules AS (
  SELECT row_number() OVER (ORDER BY rule_id) AS k, match_kind, pattern, replacement
  FROM recode_rules WHERE column_name = 'finding' AND {rule_filter}
),
base AS (SELECT row_number() OVER () AS rid, * FROM xray_metadata),
walk(rid, k, val) AS (
  SELECT rid, CAST(0 AS BIGINT), finding FROM base
  UNION ALL
  SELECT w.rid, w.k + 1,
         CASE WHEN (r.match_kind = 'equals' AND w.val = r.pattern)
                OR (r.match_kind = 'contains' AND contains(w.val, r.pattern))
              THEN r.replacement ELSE w.val END
  FROM walk AS w JOIN rules AS r ON r.k = w.k + 1
)
SELECT {out}
FROM base AS b JOIN walk AS w ON w.rid = b.rid AND w.k = (SELECT count(*) FROM rules)
"""


RECODE_EXACT_SQL = _recode_sql("match_kind = 'equals'")
RECODE_PREDICATE_SQL = _recode_sql("rule_set = 'standard'")

_RULE_ORDER = ("age", "temperature", "pO2_saturation", "leukocyte_count", "neutrophil_count", "lymphocyte_count")


def _clean_audit_sql() -> str:
    fails = []
    passed = "TRUE"
    for i, c in enumerate(_RULE_ORDER):
        ok = f"COALESCE({_q(c)} BETWEEN {_bound(c, 'lower_bound')} AND {_bound(c, 'upper_bound')}, FALSE)"
        fails.append(f"count_if(({passed}) AND NOT {ok}) AS f{i}")
        passed = f"{passed} AND {ok}"
    steps = ["SELECT 1 AS step_order, 'dedup' AS step, raw AS rows_in, raw - n AS rows_removed FROM t"]
    remaining = "n"
    for i, c in enumerate(_RULE_ORDER):
        steps.append(
            f"SELECT {i + 2}, 'range:{c}', {remaining}, f{i} FROM t"
        )
        remaining = f"{remaining} - f{i}"
    steps.append(f"SELECT {len(_RULE_ORDER) + 2}, 'recode', {remaining}, 0 FROM t")
    body = "\nUNION ALL ".join(steps)
    return f"""
WITH t AS (
  SELECT (SELECT count(*) FROM xray_metadata) AS raw, count(*) AS n, {", ".join(fails)}
  FROM (SELECT DISTINCT * FROM xray_metadata)
),
steps AS ({body})
SELECT CAST(step_order AS INTEGER) AS step_order, step,
       CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_removed AS BIGINT) AS rows_removed
FROM steps
"""


CLEAN_AUDIT_SQL = _clean_audit_sql()

CAP_OUTLIERS_SQL = f"SELECT {_capped_projection()} FROM xray_metadata"

_VALID = "age > 0 AND age < 120 AND finding IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL"

VALIDITY_FILTER_SQL = f"SELECT * FROM xray_metadata WHERE {_VALID}"

FILTER_AUDIT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count_if({_VALID}) AS BIGINT) AS rows_after,
       CAST(count(*) - count_if({_VALID}) AS BIGINT) AS rows_removed,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * (count(*) - count_if({_VALID})) / count(*) END AS percent_removed
FROM xray_metadata
"""

RECORD_PROJECTION_SQL = f"""
SELECT patientid, filename, finding, age, {_AGE_GROUP} AS age_group, {_LONG_DATE} AS study_date
FROM xray_metadata
"""

AGE_BANDS_SQL = f"SELECT *, {_AGE_GROUP} AS age_group FROM xray_metadata"

_NULLS = " + ".join(f"CAST({_q(c)} IS NULL AS INTEGER)" for c in METADATA_COLUMNS)

DROP_SPARSE_ROWS_SQL = f"SELECT * FROM xray_metadata WHERE ({_NULLS}) <= 0.3 * {len(METADATA_COLUMNS)}"


def _fill_projection(fill_age: str, fill_sex: str) -> str:
    parts = []
    for c in METADATA_COLUMNS:
        if c == "age":
            parts.append(f"COALESCE(age, {fill_age}) AS age")
        elif c == "sex":
            parts.append(f"COALESCE(sex, {fill_sex}) AS sex")
        else:
            parts.append(_q(c))
    return ", ".join(parts)


_FILL_AGE = "CAST((SELECT fill_value FROM fill_rules WHERE column_name = 'age') AS INTEGER)"
_FILL_SEX = "(SELECT fill_value FROM fill_rules WHERE column_name = 'sex')"

FILL_CONSTANTS_SQL = f"SELECT {_fill_projection(_FILL_AGE, _FILL_SEX)} FROM xray_metadata"

DROP_INCOMPLETE_ROWS_SQL = "SELECT * FROM xray_metadata WHERE " + " AND ".join(
    [f"{_q(c)} IS NOT NULL" for c in METADATA_COLUMNS] + [f"NOT isnan({_q(c)})" for c in _DOUBLE_COLUMNS]
)


def _impute_sql(stat: str, source: str = "xray_metadata") -> str:
    stats = ", ".join(f"{stat}({_clean(c)}) AS m_{c}" for c in NUMERIC_COLUMNS)
    parts = []
    for c in METADATA_COLUMNS:
        if c in NUMERIC_COLUMNS:
            stat = f"(SELECT m_{c} FROM s)"
            fill = f"CAST(trunc({stat}) AS INTEGER)" if c in _INT_COLUMNS else stat
            parts.append(f"COALESCE({_clean(c)}, {fill}) AS {_q(c)}")
        else:
            parts.append(_q(c))
    return f"WITH s AS (SELECT {stats} FROM {source}) SELECT {', '.join(parts)} FROM {source}"


IMPUTE_MEDIAN_SQL = _impute_sql("median")
IMPUTE_MEAN_SQL = _impute_sql("avg")

IMPUTE_ZERO_SQL = "SELECT " + ", ".join(
    (f"COALESCE({_clean(c)}, 0) AS {_q(c)}" if c in NUMERIC_COLUMNS else _q(c)) for c in METADATA_COLUMNS
) + " FROM xray_metadata"


def _impute_mode_sql() -> str:
    ctes = []
    for c in NUMERIC_COLUMNS:
        ctes.append(
            f"""c_{c} AS (SELECT {_clean(c)} AS v, count(*) AS n FROM xray_metadata GROUP BY 1),
m_{c} AS (
  SELECT CASE WHEN COALESCE((SELECT n FROM c_{c} WHERE v IS NULL), 0)
                   > COALESCE((SELECT max(n) FROM c_{c} WHERE v IS NOT NULL), 0) THEN NULL
              ELSE (SELECT v FROM c_{c} WHERE v IS NOT NULL ORDER BY n DESC, v ASC LIMIT 1) END AS v
)"""
        )
    parts = []
    for c in METADATA_COLUMNS:
        if c in NUMERIC_COLUMNS:
            parts.append(f"COALESCE({_clean(c)}, (SELECT v FROM m_{c})) AS {_q(c)}")
        else:
            parts.append(_q(c))
    return "WITH " + ",\n".join(ctes) + f"\nSELECT {', '.join(parts)} FROM xray_metadata"


IMPUTE_MODE_SQL = _impute_mode_sql()

MISSING_VALUE_HANDLING_SQL = (
    f"WITH kept AS (SELECT * FROM xray_metadata WHERE ({_NULLS}) <= 0.3 * {len(METADATA_COLUMNS)}),\n"
    f"step2 AS (SELECT {_fill_projection(_FILL_AGE, _FILL_SEX)} FROM kept),\n"
    + _impute_sql("median", "step2").replace("WITH s AS", "s AS", 1)
)

PROFILE_SHAPE_SQL = (
    f"SELECT CAST(count(*) AS BIGINT) AS total_records, CAST({len(METADATA_COLUMNS)} AS INTEGER) AS total_columns "
    "FROM xray_metadata"
)

PROFILE_NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({_q(c)} IS NULL) AS BIGINT) AS null_count FROM xray_metadata"
    for c in METADATA_COLUMNS
)

_NULL_CELLS = " + ".join(f"count_if({_q(c)} IS NULL)" for c in METADATA_COLUMNS)

PROFILE_COMPLETENESS_SQL = f"""
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * (count(*) * {len(METADATA_COLUMNS)} - ({_NULL_CELLS})) / (count(*) * {len(METADATA_COLUMNS)})
       END AS completeness_percentage
FROM xray_metadata
"""

PROFILE_DUPLICATES_SQL = """
SELECT CAST((SELECT count(*) FROM xray_metadata)
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM xray_metadata)) AS BIGINT) AS duplicate_rows
"""

PROFILE_COLUMN_TYPES_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'StringType()' WHEN 'INTEGER' THEN 'IntegerType()'
                      WHEN 'DOUBLE' THEN 'DoubleType()' WHEN 'BIGINT' THEN 'LongType()' ELSE data_type END
         AS column_type
FROM information_schema.columns
WHERE table_name = 'xray_metadata'
"""


def _numeric_row(c: str) -> str:
    v = f"CAST({_q(c)} AS DOUBLE)"
    return (
        f"SELECT '{c}' AS column_name, CAST(count({v}) AS BIGINT) AS value_count, avg({v}) AS mean, "
        f"stddev_samp({v}) AS stddev, min({v}) AS min, max({v}) AS max FROM xray_metadata"
    )


PROFILE_NUMERIC_SQL = "\nUNION ALL ".join(_numeric_row(c) for c in NUMERIC_COLUMNS)


def _quality_row(position: int, c: str, dtype: str) -> str:
    numeric = c in NUMERIC_COLUMNS
    v = f"CAST({_q(c)} AS DOUBLE)"
    stats = (
        f"avg({v}), stddev_samp({v}), min({v}), max({v})"
        if numeric
        else "CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)"
    )
    return (
        f"SELECT {position} AS pos, '{c}' AS column_name, '{dtype}' AS column_type, "
        f"CAST(count_if({_q(c)} IS NULL) AS BIGINT) AS null_count, "
        f"CAST(count({_q(c)}) AS BIGINT) AS non_null_count, {stats} FROM xray_metadata"
    )


_TYPE_LABELS = {"string": "StringType()", "integer": "IntegerType()", "double": "DoubleType()"}

QUALITY_REPORT_SQL = f"""
WITH per_column(pos, column_name, column_type, null_count, non_null_count, mean, stddev, min, max) AS (
{chr(10).join(("UNION ALL " if i else "") + _quality_row(i, n, _TYPE_LABELS[t.typeName()]) for i, (n, t) in enumerate(METADATA_FIELDS))}
),
totals AS (
  SELECT CAST(count(*) AS BIGINT) AS total_records,
         CAST((SELECT count(*) FROM xray_metadata)
              - (SELECT count(*) FROM (SELECT DISTINCT * FROM xray_metadata)) AS BIGINT) AS duplicate_rows,
         CASE WHEN count(*) = 0 THEN NULL
              ELSE 100.0 * (count(*) * {len(METADATA_COLUMNS)} - ({_NULL_CELLS})) / (count(*) * {len(METADATA_COLUMNS)})
         END AS completeness_percentage
  FROM xray_metadata
)
SELECT column_name, column_type, null_count, non_null_count, mean, stddev, min, max,
       (SELECT total_records FROM totals) AS total_records,
       CAST({len(METADATA_COLUMNS)} AS INTEGER) AS total_columns,
       (SELECT duplicate_rows FROM totals) AS duplicate_rows,
       (SELECT completeness_percentage FROM totals) AS completeness_percentage
FROM per_column
"""

MISSING_REPORT_SQL = f"""
SELECT column_name, null_count, 100.0 * null_count / (SELECT count(*) FROM xray_metadata) AS null_percent
FROM ({PROFILE_NULL_COUNTS_SQL}) WHERE null_count > 0
"""


def _outlier_counts_row(c: str) -> str:
    lo, hi = _bound(c, "lower_bound"), _bound(c, "upper_bound")
    return (
        f"SELECT '{c}' AS column_name, CAST(count_if({_q(c)} < {lo}) AS BIGINT) AS below_count, "
        f"CAST(count_if({_q(c)} > {hi}) AS BIGINT) AS above_count, "
        f"CAST(count_if({_q(c)} < {lo}) + count_if({_q(c)} > {hi}) AS BIGINT) AS total_count "
        f"FROM xray_metadata WHERE {_ruled(c)}"
    )


OUTLIER_COUNTS_SQL = "\nUNION ALL ".join(_outlier_counts_row(c) for c in _RULE_ORDER)

OUTLIER_SUMMARY_SQL = f"""
WITH t AS ({OUTLIER_COUNTS_SQL}),
ordered AS (
  SELECT column_name, total_count,
         CASE column_name {" ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(_RULE_ORDER))} END AS k
  FROM t
)
SELECT CAST(COALESCE(sum(total_count), 0) AS BIGINT) AS total_outliers,
       CAST(count_if(total_count > 0) AS INTEGER) AS affected_columns,
       COALESCE(string_agg(CASE WHEN total_count > 0 THEN column_name END, ', ' ORDER BY k), '')
         AS affected_column_names
FROM ordered
"""


def _outlier_cells(c: str) -> str:
    lo, hi = _bound(c, "lower_bound"), _bound(c, "upper_bound")
    v = f"CAST({_q(c)} AS DOUBLE)"
    return (
        f"SELECT '{c}' AS column_name, CASE WHEN {v} < {lo} THEN 'low' WHEN {v} > {hi} THEN 'high' END AS side, "
        f"{v} AS value FROM xray_metadata WHERE {_ruled(c)}"
    )


OUTLIER_EXAMPLES_SQL = f"""
WITH cells AS ({chr(10).join(("UNION ALL " if i else "") + _outlier_cells(c) for i, c in enumerate(_RULE_ORDER))}),
ranked AS (
  SELECT column_name, side, value,
         row_number() OVER (PARTITION BY column_name, side
                            ORDER BY CASE WHEN side = 'low' THEN value END ASC NULLS LAST,
                                     CASE WHEN side = 'high' THEN value END DESC NULLS LAST) AS rank
  FROM cells WHERE side IS NOT NULL
)
SELECT column_name, side, CAST(rank AS INTEGER) AS rank, value FROM ranked WHERE rank <= 5
"""


def _capping_row(c: str) -> str:
    v = f"CAST({_q(c)} AS DOUBLE)"
    after = f"CAST({_clamp(c, _q(c))} AS DOUBLE)"
    return (
        f"SELECT '{c}' AS column_name, CAST(count({v}) AS BIGINT) AS value_count, min({v}) AS min_before, "
        f"max({v}) AS max_before, avg({v}) AS mean_before, min({after}) AS min_after, max({after}) AS max_after, "
        f"avg({after}) AS mean_after FROM xray_metadata WHERE {_ruled(c)}"
    )


CAPPING_IMPACT_SQL = "\nUNION ALL ".join(_capping_row(c) for c in _RULE_ORDER)


def _quality_metrics(table: str) -> str:
    nulls = " + ".join(f"count_if({_q(c)} IS NULL)" for c in METADATA_COLUMNS)
    cols = _cols()
    width = len(METADATA_COLUMNS)
    return f"""SELECT CAST(count(*) AS DOUBLE) AS total_records,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS DOUBLE) AS duplicate_rows,
       CAST({nulls} AS DOUBLE) AS null_cells,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * (count(*) * {width} - ({nulls})) / (count(*) * {width}) END
         AS completeness_percentage
FROM {table}"""


CLEANING_QUALITY_DELTA_SQL = (
    PROCESSED_COHORT_CTE
    + f""", b AS ({_quality_metrics("xray_metadata")}), a AS ({_quality_metrics("processed")})
SELECT 'total_records' AS metric, (SELECT total_records FROM b) AS before, (SELECT total_records FROM a) AS after
UNION ALL SELECT 'duplicate_rows', (SELECT duplicate_rows FROM b), (SELECT duplicate_rows FROM a)
UNION ALL SELECT 'null_cells', (SELECT null_cells FROM b), (SELECT null_cells FROM a)
UNION ALL SELECT 'completeness_percentage', (SELECT completeness_percentage FROM b), (SELECT completeness_percentage FROM a)
"""
)

PROCESSED_COHORT_SQL = PROCESSED_COHORT_CTE + "SELECT * FROM processed"
FINAL_COHORT_SQL = PROCESSED_COHORT_CTE + "SELECT * FROM final"

EXPORT_FINAL_COHORT_SQL = PROCESSED_COHORT_CTE + (
    "SELECT CAST(count(*) AS BIGINT) AS written_rows, CAST(count(*) AS BIGINT) AS read_rows, "
    "TRUE AS counts_match FROM final"
)

DIAGNOSIS_SUMMARY_SQL = PROCESSED_COHORT_CTE + """
SELECT finding, CAST(count(*) AS BIGINT) AS patient_count, avg(age) AS avg_age,
       min(age) AS min_age, max(age) AS max_age
FROM processed GROUP BY finding ORDER BY patient_count DESC, finding ASC NULLS LAST
"""

GENDER_DIAGNOSIS_SQL = PROCESSED_COHORT_CTE + """
SELECT sex, finding, CAST(count(*) AS BIGINT) AS count
FROM processed GROUP BY sex, finding ORDER BY sex ASC NULLS LAST, finding ASC NULLS LAST
"""

VIEW_DIAGNOSIS_SQL = PROCESSED_COHORT_CTE + """
SELECT "view", finding, CAST(count(*) AS BIGINT) AS count
FROM processed GROUP BY "view", finding ORDER BY "view" ASC NULLS LAST, finding ASC NULLS LAST
"""


def _monthly_sql(date_expr: str) -> str:
    return PROCESSED_COHORT_CTE + f"""
, dated AS (SELECT finding, {date_expr} AS d FROM processed)
SELECT finding, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS count
FROM dated WHERE d IS NOT NULL GROUP BY 1, 2, 3
"""


TEMPORAL_TRENDS_TEXT_SQL = _monthly_sql(_LONG_DATE)
TEMPORAL_TRENDS_SQL = _monthly_sql(_ISO_DATE)

DISTINCT_FINDINGS_SQL = "SELECT DISTINCT finding FROM xray_metadata"

AGE_GROUP_COUNTS_SQL = PROCESSED_COHORT_CTE + """
SELECT age_group, CAST(count(*) AS BIGINT) AS count FROM processed GROUP BY age_group ORDER BY age_group
"""

AGE_GROUP_STATS_SQL = PROCESSED_COHORT_CTE + """
SELECT age_group, CAST(count(*) AS BIGINT) AS patient_count, avg(age) AS avg_age,
       min(age) AS min_age, max(age) AS max_age
FROM processed GROUP BY age_group
"""

AGE_GROUP_SHARE_SQL = PROCESSED_COHORT_CTE + """
SELECT age_group, CAST(count(*) AS BIGINT) AS count,
       100.0 * count(*) / (SELECT count(*) FROM processed) AS percent
FROM processed GROUP BY age_group
"""

FINDING_FREQUENCIES_SQL = PROCESSED_COHORT_CTE + """
SELECT finding, CAST(count(*) AS BIGINT) AS count FROM final GROUP BY finding ORDER BY count DESC, finding
"""

GLOBAL_AGE_STATS_SQL = PROCESSED_COHORT_CTE + """
SELECT min(age) AS min_age, max(age) AS max_age, avg(age) AS mean_age FROM final
"""

TOP_AGES_PER_FINDING_SQL = PROCESSED_COHORT_CTE + """
, counts AS (SELECT finding, age, CAST(count(*) AS BIGINT) AS patient_count FROM processed GROUP BY finding, age),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY finding ORDER BY patient_count DESC, age ASC NULLS LAST) AS rn
  FROM counts
)
SELECT finding, age, patient_count FROM ranked WHERE rn <= 3
"""

TOP_FINDINGS_SQL = PROCESSED_COHORT_CTE + """
SELECT finding, CAST(count(*) AS BIGINT) AS patient_count FROM processed GROUP BY finding
ORDER BY patient_count DESC, finding ASC NULLS LAST LIMIT 10
"""

SORT_RECORDS_SQL = PROCESSED_COHORT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY finding ASC NULLS LAST, age DESC NULLS LAST,
                                        filename ASC NULLS LAST, patientid ASC NULLS LAST) AS BIGINT) AS row_pos,
       patientid, filename, finding, age
FROM final
"""

ADHOC_SQL_SQL = PROCESSED_COHORT_CTE + """
SELECT finding, CAST(count(*) AS BIGINT) AS records,
       CAST(count_if(temperature = (SELECT lower_bound FROM range_rules WHERE column_name = 'temperature')
                  OR temperature = (SELECT upper_bound FROM range_rules WHERE column_name = 'temperature'))
            AS BIGINT) AS at_temperature_bound,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM processed GROUP BY finding
"""

CATEGORY_SHARE_SQL = PROCESSED_COHORT_CTE + """
SELECT finding, CAST(count(*) AS BIGINT) AS patient_count,
       100.0 * count(*) / (SELECT count(*) FROM processed) AS share_percent
FROM processed GROUP BY finding
"""

BAR_SERIES_SQL = PROCESSED_COHORT_CTE + """
SELECT finding, CAST(count(*) AS BIGINT) AS patient_count, format('{:,}', CAST(count(*) AS BIGINT)) AS label
FROM processed GROUP BY finding ORDER BY patient_count DESC, finding ASC NULLS LAST LIMIT 10
"""

CROSSTAB_FINDING_SEX_SQL = PROCESSED_COHORT_CTE + """
SELECT finding,
       CAST(count_if(sex = 'M') AS BIGINT) AS count_m,
       CAST(count_if(sex = 'F') AS BIGINT) AS count_f,
       CAST(count_if(sex IS NULL) AS BIGINT) AS count_null_sex,
       CAST(count_if(sex IS NOT NULL AND sex <> 'M' AND sex <> 'F') AS BIGINT) AS count_other_sex
FROM processed GROUP BY finding
"""

MONTHLY_SERIES_SQL = PROCESSED_COHORT_CTE + f"""
, dated AS (SELECT finding, CAST(date_trunc('month', {_LONG_DATE}) AS DATE) AS month_start FROM processed)
SELECT finding, month_start, CAST(count(*) AS BIGINT) AS records
FROM dated WHERE month_start IS NOT NULL GROUP BY finding, month_start
"""

SCATTER_DENSITY_SQL = """
SELECT finding, floor(temperature / 0.5) * 0.5 AS temp_bin, floor("pO2_saturation" / 2.0) * 2.0 AS spo2_bin,
       CAST(count(*) AS BIGINT) AS points
FROM xray_metadata
WHERE temperature IS NOT NULL AND NOT isnan(temperature)
  AND "pO2_saturation" IS NOT NULL AND NOT isnan("pO2_saturation")
GROUP BY 1, 2, 3
"""


def _correlation_sql() -> str:
    rows = []
    for i, a in enumerate(_RULE_ORDER):
        for b in _RULE_ORDER[i + 1 :]:
            va, vb = _clean(a), _clean(b)
            both = f"({va}) IS NOT NULL AND ({vb}) IS NOT NULL"
            xa = f"CASE WHEN {both} THEN CAST({va} AS DOUBLE) END"
            xb = f"CASE WHEN {both} THEN CAST({vb} AS DOUBLE) END"
            rows.append(
                f"""SELECT '{a}' AS column_a, '{b}' AS column_b, CAST(count_if({both}) AS BIGINT) AS pair_rows,
       CASE WHEN count_if({both}) >= 2 AND regr_sxx({xb}, {xa}) * regr_syy({xb}, {xa}) > 0
            THEN regr_sxy({xb}, {xa}) / sqrt(regr_sxx({xb}, {xa}) * regr_syy({xb}, {xa})) END AS corr
FROM xray_metadata"""
            )
    return "\nUNION ALL ".join(rows)


CORRELATION_MATRIX_SQL = _correlation_sql()

CONFLICTING_IMAGE_RECORDS_SQL = f"""
WITH versions AS (SELECT {_cols()}, count(*) AS n FROM xray_metadata GROUP BY ALL)
SELECT filename, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS version_count,
       CAST(count(DISTINCT patientid) AS BIGINT) AS patient_count
FROM versions GROUP BY filename HAVING count(*) >= 2
"""

DISTINCT_PATIENTS_PER_FINDING_SQL = """
SELECT finding, CAST(count(DISTINCT patientid) AS BIGINT) AS patients, CAST(count(*) AS BIGINT) AS records
FROM xray_metadata GROUP BY finding
"""

TOP_PATIENTS_BY_IMAGES_SQL = """
SELECT patientid, CAST(count(DISTINCT filename) AS BIGINT) AS images, CAST(count(*) AS BIGINT) AS records
FROM xray_metadata GROUP BY patientid ORDER BY images DESC, records DESC, patientid ASC NULLS LAST LIMIT 10
"""


_FOLD_FROM = "\u2010\u2011\u2012\u2013\u2014"
_FOLD_TO = "-----"

FINDING_LABEL_VARIANTS_SQL = f"""
WITH counts AS (
  SELECT finding, count(*) AS records, lower(trim(translate(finding, '{_FOLD_FROM}', '{_FOLD_TO}'))) AS key
  FROM xray_metadata WHERE finding IS NOT NULL GROUP BY finding
)
SELECT min(key) OVER same AS label_key, finding, CAST(records AS BIGINT) AS records, CAST(count(*) OVER same AS BIGINT) AS variant_count
FROM counts WINDOW same AS (PARTITION BY strip_accents(key)) QUALIFY variant_count > 1
"""

APPLY_RECORD_UPDATES_SQL = """
WITH latest AS (
  SELECT * FROM record_updates
  QUALIFY row_number() OVER (PARTITION BY patientid, filename ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT * FROM xray_metadata x
WHERE NOT EXISTS (SELECT 1 FROM latest u WHERE u.patientid = x.patientid AND u.filename = x.filename)
UNION ALL SELECT * EXCLUDE (update_id, received_at) FROM latest
"""

PATIENT_COURSES_SQL = """
WITH readings AS (
  UNPIVOT (SELECT DISTINCT * FROM xray_metadata)
  ON temperature, "pO2_saturation", leukocyte_count, neutrophil_count, lymphocyte_count INTO NAME measurement VALUE v
), days AS (
  SELECT patientid, measurement, "offset" AS d, avg(v) AS v, count(*) AS n FROM readings
  WHERE "offset" IS NOT NULL AND NOT isnan(v) GROUP BY ALL
)
SELECT patientid, measurement, min(d) AS first_day, max(d) AS last_day, arg_min(v, d) AS first_value, arg_max(v, d) AS last_value,
       CAST(sum(n) AS BIGINT) AS readings
FROM days GROUP BY patientid, measurement HAVING count(*) > 1
"""

_FLAGS = (
    "RT_PCR_positive", "survival", "intubated", "intubation_present",
    "went_icu", "in_icu", "needed_supplemental_O2", "extubated",
)

CLINICAL_FLAG_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS flag, {_q(c)} AS value, CAST(count(*) AS BIGINT) AS records FROM xray_metadata GROUP BY 2"
    for c in _FLAGS
)


def _flag(c: str) -> str:
    key = f"lower(trim({_q(c)}))"
    return (
        f"CASE WHEN {key} IN ('y', 'yes', 'true', '1') THEN 'Y' WHEN {key} IN ('n', 'no', 'false', '0') THEN 'N' "
        f"WHEN {key} IN ('unknown', '') THEN NULL ELSE {_q(c)} END AS {_q(c)}"
    )


CLINICAL_FLAGS_STANDARDIZED_SQL = "SELECT " + ", ".join(
    _flag(c) if c in _FLAGS else _q(c) for c in METADATA_COLUMNS
) + " FROM xray_metadata"


def expected_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    return {name: _guard_count_if(sql) for name, sql in _EXPECTED.items()}


_EXPECTED = {
        "drop_sparse_rows": DROP_SPARSE_ROWS_SQL,
        "fill_constants": FILL_CONSTANTS_SQL,
        "drop_incomplete_rows": DROP_INCOMPLETE_ROWS_SQL,
        "impute_zero": IMPUTE_ZERO_SQL,
        "impute_median": IMPUTE_MEDIAN_SQL,
        "impute_mean": IMPUTE_MEAN_SQL,
        "impute_mode": IMPUTE_MODE_SQL,
        "missing_value_handling": MISSING_VALUE_HANDLING_SQL,
        "profile_shape": PROFILE_SHAPE_SQL,
        "profile_null_counts": PROFILE_NULL_COUNTS_SQL,
        "profile_completeness": PROFILE_COMPLETENESS_SQL,
        "profile_duplicates": PROFILE_DUPLICATES_SQL,
        "profile_column_types": PROFILE_COLUMN_TYPES_SQL,
        "profile_numeric": PROFILE_NUMERIC_SQL,
        "quality_report": QUALITY_REPORT_SQL,
        "missing_report": MISSING_REPORT_SQL,
        "outlier_counts": OUTLIER_COUNTS_SQL,
        "outlier_examples": OUTLIER_EXAMPLES_SQL,
        "capping_impact": CAPPING_IMPACT_SQL,
        "outlier_summary": OUTLIER_SUMMARY_SQL,
        "cleaning_quality_delta": CLEANING_QUALITY_DELTA_SQL,
        "prepare_cohort": PROCESSED_COHORT_SQL,
        "final_cohort": FINAL_COHORT_SQL,
        "register_cohort_view": PROCESSED_COHORT_SQL,
        "export_final_cohort": EXPORT_FINAL_COHORT_SQL,
        "diagnosis_summary": DIAGNOSIS_SUMMARY_SQL,
        "gender_diagnosis": GENDER_DIAGNOSIS_SQL,
        "view_diagnosis": VIEW_DIAGNOSIS_SQL,
        "temporal_trends_text": TEMPORAL_TRENDS_TEXT_SQL,
        "temporal_trends": TEMPORAL_TRENDS_SQL,
        "distinct_findings": DISTINCT_FINDINGS_SQL,
        "age_group_counts": AGE_GROUP_COUNTS_SQL,
        "age_group_stats": AGE_GROUP_STATS_SQL,
        "age_group_share": AGE_GROUP_SHARE_SQL,
        "finding_frequencies": FINDING_FREQUENCIES_SQL,
        "global_age_stats": GLOBAL_AGE_STATS_SQL,
        "top_ages_per_finding": TOP_AGES_PER_FINDING_SQL,
        "top_findings": TOP_FINDINGS_SQL,
        "sort_records": SORT_RECORDS_SQL,
        "adhoc_sql": ADHOC_SQL_SQL,
        "category_share": CATEGORY_SHARE_SQL,
        "bar_series": BAR_SERIES_SQL,
        "crosstab_finding_sex": CROSSTAB_FINDING_SEX_SQL,
        "monthly_series": MONTHLY_SERIES_SQL,
        "scatter_density": SCATTER_DENSITY_SQL,
        "correlation_matrix": CORRELATION_MATRIX_SQL,
        "conflicting_image_records": CONFLICTING_IMAGE_RECORDS_SQL,
        "distinct_patients_per_finding": DISTINCT_PATIENTS_PER_FINDING_SQL,
        "top_patients_by_images": TOP_PATIENTS_BY_IMAGES_SQL,
    "apply_record_updates": APPLY_RECORD_UPDATES_SQL,
    "patient_courses": PATIENT_COURSES_SQL,
    "finding_label_variants": FINDING_LABEL_VARIANTS_SQL,
    "clinical_flag_values": CLINICAL_FLAG_VALUES_SQL,
    "clinical_flags_standardized": CLINICAL_FLAGS_STANDARDIZED_SQL,
    }
