"""Default rules for chest-imaging metadata.

Every operator takes its rules as arguments; these are the defaults a study team
starts from. The rule tables shipped with a dataset (range, recode and fill rules)
override them.
"""

from __future__ import annotations

# Plausible bounds per measurement, inclusive: column -> (lower, upper).
CAPPING_RANGES: dict[str, tuple[float, float]] = {
    "age": (0, 120),
    "temperature": (35, 43),
    "pO2_saturation": (70, 100),
    "leukocyte_count": (2, 11),
    "neutrophil_count": (1.5, 8),
    "lymphocyte_count": (1, 4.8),
}

# Age bands: upper edges (exclusive) and labels; the last label takes every larger age.
AGE_BAND_EDGES: tuple[int, ...] = (30, 60)
AGE_BAND_LABELS: tuple[str, ...] = ("Junior", "Middle", "Senior")

# A record is valid with lower < age < upper and these columns present.
VALID_AGE_OPEN_RANGE: tuple[int, int] = (0, 120)
REQUIRED_COLUMNS: tuple[str, ...] = ("finding", "sex", "age")

# Columns whose missing values matter most in a cohort.
CRITICAL_COLUMNS: tuple[str, ...] = ("finding", "sex", "age", "age_group")

# Study-date text format of the long form, e.g. "March 05, 2020".
LONG_DATE_PATTERN = "MMMM dd, yyyy"

# English month names, January to December, as the long date form spells them.
MONTH_NAMES: tuple[str, ...] = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Constant fills used when a dataset brings no fill rules.
FILL_VALUES: dict[str, object] = {"age": 50, "sex": "Unknown"}

# Share of missing cells above which a record is dropped.
SPARSE_ROW_THRESHOLD = 0.3

# Name under which the processed cohort is exposed to SQL.
COHORT_VIEW = "patients"

# Spellings of yes/no flags, compared after trimming and lower-casing: each maps to Y or N;
# the "unknown" spellings become NULL. Anything else is kept as written.
FLAG_YES: tuple[str, ...] = ("y", "yes", "true", "1")
FLAG_NO: tuple[str, ...] = ("n", "no", "false", "0")
FLAG_UNKNOWN: tuple[str, ...] = ("unknown", "")
