"""End-to-end plans: cohort preparation, SQL exposure and the standard report bundle."""

from cohortkit.plans.cohort import CohortRules, final_cohort, prepare_cohort
from cohortkit.plans.sql import bundle, execute_query, register_table, standard_analytics

__all__ = [
    "CohortRules",
    "bundle",
    "execute_query",
    "final_cohort",
    "prepare_cohort",
    "register_table",
    "standard_analytics",
]
