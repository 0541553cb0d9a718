"""A quality classifier that trains two views of a document on each other's confident guesses."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.tables import settle

_TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")
METADATA = ["lang", "source", "n_chars"]
_LEVELS = 8
#: Texts whose features a task holds at a time.
_TOGETHER = 500


@dataclass(frozen=True)
class View:
    """A logistic regression over binary features: the weight of each, and the intercept."""

    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class QualityModel:
    tokens: dict[str, int]
    content: View
    page_features: dict[str, int]
    page: View
    blend: np.ndarray


def content_tokens(text: str | None) -> set[str]:
    return set(_TOKEN.findall((text or "").lower()))


def page_features(text: str | None, lang: str | None, source: str | None, n_chars: int | None) -> set[str]:
    """What is known of a document besides its words: its record and the shape of its page, in steps."""
    text = text or ""
    words, size = text.split(), max(1, len(text))
    repeated = sum(map(str.__eq__, words, words[1:])) / max(1, len(words))
    letters = sum(map(len, re.findall(r"[^\W\d_]+", text))) / size
    upper = sum(map(len, re.findall(r"[A-ZÀ-Þ]+", text))) / size
    shares = {"repeated": repeated, "letters": letters, "upper": upper, "distinct": len(set(words)) / max(1, len(words)),
              "digits": sum(map(len, re.findall(r"\d+", text))) / size}
    steps = {k: round(v * 2 * _LEVELS) for k, v in shares.items()}
    steps |= {"chars": int(math.log2(1 + (n_chars or 0))), "lines": int(math.log2(1 + text.count("\n"))), "lang": lang, "source": source}
    return {f"{k}={v}" for k, v in steps.items()}


def _columns(docs: DataFrame) -> list:
    """Id, text and metadata of ``docs``; metadata that it lacks is null."""
    kinds = {"lang": "string", "source": "string", "n_chars": "long"}
    return [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
            *[(F.col(c) if c in docs.columns else F.lit(None)).cast(t).alias(c) for c, t in kinds.items()]]


def _described(docs: DataFrame) -> DataFrame:
    """The features of both views for every row."""

    def run(batches):
        for batch in batches:
            ids, texts, *rest = (c.to_pylist() for c in batch.columns)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([list(content_tokens(t)) for t in texts], pa.list_(pa.string())),
                 pa.array([list(page_features(*x)) for x in zip(texts, *rest)], pa.list_(pa.string()))], ["doc_id", "tokens", "page"])

    return docs.select(*_columns(docs)).mapInArrow(run, "doc_id long, tokens array<string>, page array<string>")


class _Sparse:
    """Rows of feature numbers."""

    def __init__(self, rows: list[list[int]], width: int):
        self.lengths, self.width = np.array([len(r) for r in rows], np.int64), width
        self.columns = np.array([c for r in rows for c in r], np.int64)
        self.row_of = np.repeat(np.arange(len(rows)), self.lengths)

    def logits(self, view: View) -> np.ndarray:
        return np.bincount(self.row_of, view.weights[self.columns], len(self.lengths)) + view.bias

    def fit(self, target: np.ndarray, weight: np.ndarray, steps: int = 120, rate: float = 0.15) -> View:
        """Logistic regression by Adam over all rows; rows of weight 0 do not count."""
        value, mean, square = np.zeros(self.width + 1), np.zeros(self.width + 1), np.zeros(self.width + 1)
        for step in range(1, steps + 1):
            error = weight * (1 / (1 + np.exp(-np.clip(self.logits(View(value[:-1], value[-1])), -30, 30))) - target)
            slope = np.append(np.bincount(self.columns, error[self.row_of], self.width), error.sum()) / weight.sum()
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return View(value[:-1], float(value[-1]))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _weigh(columns: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Weights of a small logistic regression by Newton's method, held near equal shares by a weak penalty.

    A step that would raise the loss is halved: with few rows, whole steps can run away.
    """
    start = np.append(np.full(len(columns) - 1, 1 / (len(columns) - 1)), 0.0)

    def loss(weights: np.ndarray) -> float:
        logits = weights @ columns
        return (np.logaddexp(0, logits) - truth * logits).sum() + 0.25 * ((weights - start) ** 2).sum()

    weights = start
    for _ in range(50):
        p = _sigmoid(weights @ columns)
        slope = columns @ (p - truth) + 0.5 * (weights - start)
        step = np.linalg.solve((columns * (p * (1 - p))) @ columns.T + 0.5 * np.eye(len(start)), slope)
        while np.abs(step).max() > 1e-9 and loss(weights - step) > loss(weights):
            step = step / 2
        weights = weights - step
    return weights


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, token_features: int = 300,
                        rounds: int = 3, confident: float = 0.97) -> QualityModel:
    """Train the text view and the page view on ``labels`` and on each other's pseudo-labels.

    A document is good if its label has ``quality`` 1 and ``toxic`` 0. At most ``sample_rows``
    labelled documents are read to fit the model, chosen by a hash of their id. In each round
    each view labels every unlabelled document; the other view learns from those it is
    ``confident`` about, again from ``sample_rows`` at most. A quarter of the labelled rows is
    kept apart to calibrate the views and weigh them against each other. Labels with a null are
    left out. Without any label all documents score 1.
    """
    graded = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality", "toxic").dropna().dropDuplicates(["doc_id"])
              .select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good")))
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).dropna().distinct()
    chosen = settle(ids.join(graded, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = settle(_described(docs.join(F.broadcast(chosen), "doc_id", "left_semi")).dropDuplicates(["doc_id"]).join(F.broadcast(chosen), "doc_id"))

    totals = {r["good"]: r["count"] for r in sample.groupBy("good").count().collect()}
    good, bad = totals.get(1, 0), totals.get(0, 0)
    if not good or not bad:
        return QualityModel({}, View(np.zeros(0), 0.0), {}, View(np.zeros(0), 0.0), np.array([0.0, 0.0, 30.0 if good or not bad else -30.0]))

    def frequent(column: str, most: int) -> dict[str, int]:
        """The features whose share differs most between good and bad documents, for their number."""
        counts = sample.select("good", F.explode(column).alias("f")).groupBy("f").agg(
            F.sum("good").alias("g"), F.sum(1 - F.col("good")).alias("b")).where("g + b >= 3")
        share = (F.col("g") + F.col("b") + 1) / (good + bad + 2)
        gap = F.abs(F.col("g") / good - F.col("b") / bad) / F.sqrt(share * (1 - share))
        return {r["f"]: k for k, r in enumerate(counts.orderBy(gap.desc(), "f").limit(most).select("f").collect())}

    tokens, pages = frequent("tokens", token_features), frequent("page", token_features)

    def numbered(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _TOGETHER):
                part = batch.slice(at, _TOGETHER)
                texts, *rest = (c.to_pylist() for c in part.columns[1:])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([[tokens[t] for t in content_tokens(x) & tokens.keys()] for x in texts], pa.list_(pa.int32())),
                     pa.array([[pages[f] for f in page_features(*x) & pages.keys()] for x in zip(texts, *rest)], pa.list_(pa.int32()))], ["doc_id", "tokens", "page"])

    # Every text is read once for its features; the rounds read these.
    numbers = settle(docs.select(*_columns(docs)).mapInArrow(numbered, "doc_id long, tokens array<int>, page array<int>"))
    rows = sorted(numbers.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).collect())
    unlabelled = settle(numbers.join(graded, "doc_id", "left_anti"))
    truth = np.array([r["good"] for r in rows], np.float64)
    held = np.random.default_rng(5).random(len(rows)) < 0.25
    if len(set(truth[held])) < 2 or len(set(truth[~held])) < 2:
        held = np.zeros(len(rows), bool)
    names, widths = ["tokens", "page"], [max(1, len(tokens)), max(1, len(pages))]
    own = [_Sparse([r[c] for r in rows], w) for c, w in zip(names, widths)]
    calibrating = held if held.any() else np.ones(len(rows), bool)

    def calibrated(logits: list[np.ndarray]) -> np.ndarray:
        """How far to trust each view's logits, and an offset, from the rows kept apart."""
        return _weigh(np.stack([np.clip(x, -12, 12) for x in logits] + [np.ones(len(rows))])[:, calibrating], truth[calibrating])

    def fit(guessed: list[list]) -> list[View]:
        """Fit each view to the labelled rows and to the rows that the other view is sure of."""
        return [_Sparse([*(r[c] for r in rows), *(g["features"] for g in more)], w)
                .fit(np.append(truth, [g["good"] for g in more]), np.append((~held).astype(float), np.full(len(more), 0.3)))
                for c, w, more in zip(names, widths, guessed)]

    fitted = fit([[], []])
    for _ in range(rounds):
        trust = [calibrated([x.logits(v)]) for x, v in zip(own, fitted)]
        guessed = [_confident(unlabelled, names[k], names[1 - k], fitted[k], trust[k], confident, sample_rows) for k in (1, 0)]
        fitted = fit(guessed)
    return QualityModel(tokens, fitted[0], pages, fitted[1], calibrated([x.logits(v) for x, v in zip(own, fitted)]))


def _confident(unlabelled: DataFrame, view: str, other: str, fitted: View, trust: np.ndarray, confident: float, most: int) -> list:
    """Label all unlabelled documents by one view and return the ``other`` view's features of those it is sure about, up to ``most``."""

    def guess(batches):
        for batch in batches:
            good = _sigmoid(np.clip(_Sparse(batch.column(1).to_pylist(), len(fitted.weights)).logits(fitted), -12, 12) * trust[0] + trust[1])
            sure = pa.array(np.maximum(good, 1 - good) >= confident)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((good > 0.5).astype(np.int32)), batch.column(2)], ["doc_id", "good", "features"]).filter(sure)

    sure = unlabelled.select("doc_id", view, other).mapInArrow(guess, "doc_id long, good int, features array<int>")
    return sure.orderBy(F.xxhash64("doc_id"), "doc_id", "features").limit(most).collect()


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """A column for ``docs`` with the probability, from 0 to 1, that a document is good.

    Whole texts are read. A null text counts as empty; metadata that is null or missing is a
    value of its own. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        m = shared.value
        rows = zip(*(c.to_pylist() for c in (text, lang, source, n_chars)))
        logits = np.array([[m.content.bias + sum(m.content.weights[m.tokens[t]] for t in content_tokens(x[0]) & m.tokens.keys()),
                            m.page.bias + sum(m.page.weights[m.page_features[f]] for f in page_features(*x) & m.page_features.keys()), 1.0]
                           for x in rows]).reshape(-1, 3)
        logits[:, :2] = np.clip(logits[:, :2], -12, 12)
        return pa.array(_sigmoid(logits @ m.blend))

    return score(*_columns(docs)[1:])
