"""Language identification from word frequencies, with shorter and shorter character n-grams for unseen words."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST_GRAM = 4
_WORD = re.compile(r"[^\W\d_]+")
#: Bytes of text that a task works on at a time.
_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language, relative to their mean over the languages.

    ``words`` gives a word's row in ``word_scores``. ``grams`` holds the numbers of the
    n-grams (see :func:`gram_numbers`) in ascending order, as ``gram_scores`` does.
    """

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: np.ndarray
    gram_scores: np.ndarray


def words_of(text: str) -> list[str]:
    """The lower-cased runs of letters."""
    return [w for w in _WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def gram_numbers(words: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Number the character n-grams of ``words``, each word with a space at both ends.

    Returns the word each character belongs to and, for each length from 1 to
    ``LONGEST_GRAM``, a 64-bit number of the n-gram that starts at each character and
    whether the word is long enough for it.
    """
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    characters = np.frombuffer("".join([f" {w} " for w in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(characters))
    numbers, found = np.zeros_like(characters), []
    for length in range(1, LONGEST_GRAM + 1):
        following = np.zeros_like(characters)
        following[:len(characters) - length + 1] = characters[length - 1:]
        numbers = numbers * 0x5851F42D4C957F2D + following
        found.append((numbers, left >= length))
    return np.repeat(np.arange(len(words)), sizes), found


def _slices(batches):
    """Cut batches so that the texts in their second column stay near ``_BYTES``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _BYTES, prepend=-1))
        yield from (batch.slice(at, to - at) for at, to in zip(starts, [*starts[1:], batch.num_rows]))


def _summed(lang, item, n) -> pa.Table:
    """Add up ``n`` per language and item."""
    rows = pa.table({"lang": lang, "item": item, "n": n}).group_by(["lang", "item"], use_threads=False).aggregate([("n", "sum")])
    return rows.select(["lang", "item", "n_sum"]).rename_columns(["lang", "item", "n"])


def _count_words(batches):
    for batch in _slices(batches):
        tokens = pc.utf8_split_whitespace(batch.column(1))
        langs = batch.column(0).take(pc.list_parent_indices(tokens))
        # whole tokens are counted first, so that each is taken apart only once
        counts = _summed(langs, pc.list_flatten(tokens), pa.array(np.ones(len(langs), np.int64)))
        words = [words_of(t) for t in counts["item"].to_pylist()]
        source = pa.array(np.repeat(np.arange(len(words)), [len(w) for w in words]).astype(np.int64))
        yield from _summed(counts["lang"].take(source), pa.array([w for ws in words for w in ws], pa.string()), counts["n"].take(source)).to_batches()


def _count_grams(batches):
    for batch in _slices(batches):
        word, found = gram_numbers(batch.column(1).to_pylist())
        for numbers, fits in found:
            source = pa.array(word[fits])
            yield from _summed(batch.column(0).take(source), pa.array(numbers[fits]), batch.column(2).take(source)).to_batches()


def _table(counts: DataFrame, languages: list[str], most: int) -> tuple[list, np.ndarray]:
    """The ``most`` frequent items of each language in ascending order, and their smoothed log frequencies per language."""
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    per_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{k}") for k, lang in enumerate(languages)]
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "item"))
    chosen = counts.withColumn("place", place).where(F.col("place") <= most).select("item").distinct()
    top = sorted(counts.join(chosen, "item", "left_semi").groupBy("item").agg(F.sum("n"), *per_language).collect())
    seen = np.array([r[2:] for r in top], np.float64).reshape(len(top), len(languages))
    share = (seen + 0.5) / (np.array([totals.get(lang, 0) for lang in languages]) + 0.5 * (len(top) + 1))
    logs = np.log(share)
    return [r["item"] for r in top], logs - logs.mean(axis=1, keepdims=True) if top else logs


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         words: int = 30_000, grams: int = 30_000) -> LanguageModel:
    """Count every word of every labelled text and keep the most frequent ones of each language.

    ``words`` and ``grams`` bound the model's size per language, so that a large language takes
    no room from a small one. They do not bound the text that is counted: words beyond them are scored by their character n-grams. Rows without a text or a language teach
    nothing. Other columns are not read.
    """
    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    counted = labelled.mapInArrow(_count_words, "lang string, item string, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")).persist()
    languages = sorted(r["lang"] for r in counted.select("lang").distinct().collect())
    known, scores = _table(counted, languages, words)
    parts = counted.mapInArrow(_count_grams, "lang string, item long, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")).persist()
    numbers, gram_scores = _table(parts, languages, grams)
    parts.unpersist()
    counted.unpersist()
    return LanguageModel(languages, {w: k for k, w in enumerate(known)}, scores, np.array(numbers, np.int64), gram_scores)


def _sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Add up the rows of ``values`` that share a number in ``rows``."""
    return np.stack([np.bincount(rows, column, size) for column in values.T], axis=1)


def _unseen_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """Score each word by the mean of its n-grams: at each character the longest known one, if any."""
    word, found = gram_numbers(words)
    row = np.full(len(word), -1)
    for numbers, fits in found:  # longer ones replace shorter ones
        at = np.minimum(np.searchsorted(model.grams, numbers), len(model.grams) - 1)
        row = np.where(fits & (model.grams[at] == numbers), at, row)
    word, row = word[row >= 0], row[row >= 0]
    return _sums(word, model.gram_scores[row], len(words)) / np.maximum(1, np.bincount(word, minlength=len(words)))[:, None]


def _token_scores(tokens: list[str], model: LanguageModel) -> np.ndarray:
    """Per token the sum of its words' scores for each language, and last its number of words."""
    words = [words_of(t) for t in tokens]
    token = np.repeat(np.arange(len(tokens)), np.array([len(w) for w in words], np.int64))
    flat = [w for ws in words for w in ws]
    row = np.array([model.words.get(w, -1) for w in flat], np.int64)
    scores = np.ones((len(flat), len(model.languages) + 1))
    scores[row >= 0, :-1] = model.word_scores[row[row >= 0]]
    if (row < 0).any():
        scores[row < 0, :-1] = _unseen_scores([flat[k] for k in np.flatnonzero(row < 0)], model)
    return _sums(token, scores, len(tokens))


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the language's posterior) for every row.

    Only the text is used. A text that is null or has no letter gets ``und`` and score 0, as
    does every text if the model knows no language. Equal scores go to the first language in
    alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in _slices(batches):
            best, score = np.full(batch.num_rows, len(model.languages)), np.zeros(batch.num_rows)
            tokens = pc.utf8_split_whitespace(batch.column(1))
            coded = pc.list_flatten(tokens).dictionary_encode()
            if model.languages and len(coded):
                each = _token_scores(coded.dictionary.to_pylist(), model)[coded.indices.to_numpy()]
                total = _sums(pc.list_parent_indices(tokens).to_numpy(), each, batch.num_rows)
                read, total = total[:, -1] > 0, total[:, :-1]
                best[read] = total[read].argmax(axis=1)
                score[read] = 1 / np.exp(total[read] - total[read].max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    ids = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return ids.mapInArrow(run, "doc_id long, lang_pred string, score double")
