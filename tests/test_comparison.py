"""Drift, change points and note search against plain Python versions."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime

from pyspark.sql import functions as F

from cohortkit.jobs import comparison
from cohortkit.operators import search
from cohortkit.operators.drift import change_points, compare_columns
from cohortkit.operators.search import index_texts, search_texts
from plain_tables import distinct, near, rows

NUMBERS = ["offset", "age", "temperature", "pO2_saturation", "leukocyte_count", "neutrophil_count", "lymphocyte_count"]
TEXTS = ["sex", "finding", "RT_PCR_positive", "survival", "intubated", "intubation_present", "went_icu", "in_icu", "needed_supplemental_O2", "extubated", "view", "modality"]


def test_drift_of_empty_sides(spark):
    some = spark.createDataFrame([(1.0, "x"), (float("nan"), None)], "n double, t string")
    none = some.where("false")
    assert near(compare_columns(some, none, ["t"], ["n"]).collect(), [("t", 50.0, None, None), ("n", 50.0, None, None)])
    assert near(compare_columns(some, some, ["t"], ["n"]).collect(), [("t", 50.0, 50.0, 0.0), ("n", 50.0, 50.0, 0.0)])


def month_of(text):
    for form in ("%B %d, %Y", "%b %d, %Y", "%B %Y", "%b %Y", "%Y-%m-%d", "%m/%d/%Y"):
        try:
            day = datetime.strptime(text or "", form)
        except ValueError:
            continue
        if re.fullmatch(r"[A-Z][a-z]+ (\d{1,2}, )?\d{4}|\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}", text):
            return day.year * 12 + day.month - 1


def test_finding_change_points(spark, odd_dir):
    counts = defaultdict(Counter)
    for r in distinct(rows(odd_dir, "xray_metadata")):
        if (m := month_of(r["date"])) is not None:
            counts[r["finding"]][m] += 1
    months = range(min(min(c) for c in counts.values()), max(max(c) for c in counts.values()) + 1)
    wanted = []
    for finding, own in counts.items():
        series = [own[m] for m in months]
        apart = [abs(sum(series[:k]) * len(series) - sum(series) * k) for k in range(len(series))]
        if max(apart):
            k = apart.index(max(apart))
            wanted.append((finding, date(months[k] // 12, months[k] % 12 + 1, 1), sum(series[:k]) / k, sum(series[k:]) / (len(series) - k)))
    found = comparison.finding_change_points(spark, odd_dir).collect()
    assert near([r[:4] for r in found], wanted) and all(0 <= r.p_value <= 1 for r in found)


def test_chance_of_a_shift(spark):
    series = [4, 5, 4, 1, 0, 1, 0]
    rows = [("shifts", i, n) for i, n in enumerate(series) if n] + [("even", i, 2) for i in range(7)]
    most = lambda s: max(abs(sum(s[:k]) * len(s) - sum(s) * k) for k in range(len(s)))
    orders = list(itertools.permutations(series))
    exact = sum(most(o) >= most(series) for o in orders) / len(orders)
    (found,) = change_points(spark.createDataFrame(rows, "g string, step int, n long"), "g").collect()
    assert (found.g, found.step) == ("shifts", 3) and abs(found.p_value - exact) < 0.02


def plain_search(notes, search):
    split = lambda t: [w.lower() for w in re.findall(r"[^\W_]+", t)]
    texts = {n: Counter(split(n)) for n in notes}
    mean = sum(c.total() for c in texts.values()) / len(texts)
    score = defaultdict(float)
    for word in set(split(search)):
        holding = [n for n in texts if texts[n][word]]
        for n in holding:
            f = texts[n][word]
            score[n] += math.log(1 + (len(texts) - len(holding) + 0.5) / (len(holding) + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * texts[n].total() / mean)
    best = sorted(score, key=lambda n: (-round(score[n], 6), n))[:10]
    return [(search, i + 1, n, round(score[n], 6), notes[n]) for i, n in enumerate(best)]


def test_note_search(spark, odd_dir):
    notes = Counter(r["clinical_notes"] for r in rows(odd_dir, "xray_metadata") if r["clinical_notes"] is not None)
    wanted = [row for s in comparison.SEARCHES for row in plain_search(notes, s)]
    assert near(comparison.note_search(spark, odd_dir).collect(), wanted, 5)


def test_search_from_a_stored_index(spark, tmp_path):
    texts = ["fever and cough"] * 3 + ["Fièvre, toux 38", "fever fever", "", None, "no match"] + [f"tie {chr(97 + i)}" for i in range(14)]
    index_texts(spark.createDataFrame([(t,) for t in texts], "note string"), "note", f"{tmp_path}/index")
    searches = ["FEVER fever", "toux fièvre", "tie", "absent", "?!"]
    wanted = [row for s in searches for row in plain_search(Counter(t for t in texts if t is not None), s)]
    assert near(search_texts(spark, f"{tmp_path}/index", searches).collect(), wanted, 5)


def test_word_lists_take_less_room_than_the_texts(spark, tmp_path):
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefghij", k=9)) for _ in range(400)]
    texts = [(" ".join(draw.choices(vocabulary, k=40)),) for _ in range(3000)]
    index_texts(spark.createDataFrame(texts, "note string"), "note", f"{tmp_path}/index")
    stored = {part: sum(f.stat().st_size for f in (tmp_path / "index" / part).rglob("*.parquet")) for part in ("texts", "words")}
    assert 0 < stored["words"] < stored["texts"]


def test_an_index_splits_each_text_once(spark, tmp_path, monkeypatch):
    split = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(search, "words", F.udf(lambda text: split.add(1) or text.split(), "array<string>"))
    texts = [(f"note {i}",) for i in range(20)] + [("note 1",), (None,), ("",)]
    index_texts(spark.createDataFrame(texts, "note string"), "note", f"{tmp_path}/index")
    assert split.value == 21
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/index/totals").collect()] == [(21, 40 / 21)]


def test_reading_an_answer_again_does_not_search_again(spark, tmp_path):
    index_texts(spark.createDataFrame([("fever and cough",), ("no fever",)], "note string"), "note", f"{tmp_path}/index")
    found = search_texts(spark, f"{tmp_path}/index", ["cough", "fever"])
    assert found.count() == 3
    assert not [file for file in found.inputFiles() if "/index/words/" in file]
