"""Pairing of cases with comparable controls, without using anybody twice."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ordering import sort_with_positions


def _pair_counts(most_apart: int):
    """How many of each case age pair with each control age in one stratum, from the people per age.

    Pairs of equal age come first, then those one year apart, and so on, each by case age and
    control age. Within two ages, people pair in the order of their ids. So who pairs with whom
    follows from the counts alone.
    """
    def pair(ages: pd.DataFrame) -> pd.DataFrame:
        free = {True: {}, False: {}}
        for a in ages.itertuples():
            free[a.is_case][a.age] = [a.begin, a.people]
        found = []
        for apart in range(most_apart + 1):
            for age in sorted(free[True]):
                for other in sorted({age - apart, age + apart} & set(free[False])):
                    case, control = free[True][age], free[False][other]
                    if n := min(case[1], control[1]):
                        found.append((case[0], control[0], n))
                        for side in (case, control):
                            side[0] += n
                            side[1] -= n
        return pd.DataFrame(found, columns=["case_from", "control_from", "pairs"])

    return pair


def match_cases(people: DataFrame, strata: Sequence[str], most_apart: int) -> DataFrame:
    """Pair cases with controls of the same strata whose ages are at most ``most_apart`` years apart.

    ``people`` has ``id``, ``is_case``, an integer ``age`` and the strata, all without NULLs.
    Possible pairs rank by age difference, case age, control age and the two ids; down this
    list a pair is taken if both are still free. Returns ``case_id``, ``control_id``, the
    strata, ``case_age`` and ``control_age``. Only the numbers of people per age are matched
    step by step; the people are numbered in a distributed sort and joined by number.
    """
    order = ["is_case", *strata, "age", "id"]
    numbered = sort_with_positions(people.select(*order), [F.col(c) for c in order], "place")
    ages = numbered.groupBy("is_case", *strata, "age").agg(F.min("place").alias("begin"), F.count("*").alias("people"))
    runs = ages.groupBy(*strata).applyInPandas(_pair_counts(most_apart), "case_from long, control_from long, pairs long")
    # One row for each pair, made where the run is: numbers only.
    pairs = runs.select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("pairs") - 1)).alias("k"), "case_from", "control_from").select(
        (F.col("case_from") + F.col("k")).alias("_case"), (F.col("control_from") + F.col("k")).alias("_control"))
    cases = numbered.select(F.col("place").alias("_case"), F.col("id").alias("case_id"), *strata, F.col("age").alias("case_age"))
    controls = numbered.select(F.col("place").alias("_control"), F.col("id").alias("control_id"), F.col("age").alias("control_age"))
    return pairs.join(cases, "_case").join(controls, "_control").select("case_id", "control_id", *strata, "case_age", "control_age")
