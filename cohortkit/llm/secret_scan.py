"""Secrets in texts: strings of a known form, and strings too random to be written by hand."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms by kind. An assigned value counts from ``ASSIGNED_CHARS`` characters on.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
LONG_HEX = "[0-9a-f]{24,}"
ASSIGNED_CHARS = 6
KNOWN_FORMS = ["assign", "access", "hex"]


@dataclass(frozen=True)
class CharacterClass:
    """Strings of one alphabet; a secret has ``bits`` of entropy in some ``window`` of characters."""

    kind: str
    alphabet: str
    pattern: str
    window: int
    bits: float


_DIGITS, _LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
CLASSES = [
    CharacterClass("random_hex", _DIGITS + "abcdefABCDEF", r"(?<![0-9A-Za-z])[0-9a-fA-F]{24,}(?![0-9A-Za-z])", 24, 3.0),
    CharacterClass("random_text", _DIGITS + _LETTERS + _LETTERS.upper() + "+/_=-", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}", 24, 4.0),
]
_WORD = "(?>[A-Z]{2,}|[A-Za-z][a-z]*|[0-9]{1,4}|)"
#: Random-looking strings that are no secrets: ids in UUID form, words and short numbers between
#: separators, strings without a digit, counted-up alphabets and marked examples.
ALLOWED = ["^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", rf"^{_WORD}(?:[+/_=-]++{_WORD})++$",
           "^[^0-9]+$", "0123456789", "(?i)abcdefghij|example"]

#: Matches whose places are summed up in one list before the lists are joined.
_RUN = 256


def _places(text: Column, pattern: str) -> Column:
    """Start, end and value of every match, left to right, in code points.

    The lengths of the matches and of the pieces between them add up to the places. They are
    summed in runs, so that a text with very many matches costs no quadratic copying.
    """
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    runs = F.transform(F.array(pieces), lambda p: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(p) - 1) / _RUN).cast("int")), lambda k: F.slice(p, k * _RUN + 1, _RUN)))[0]
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state, piece):
        start = state.at + piece.gap
        end = start + F.coalesce(F.length(piece.value), F.lit(0))
        return F.struct(end.alias("at"), F.array_append(state.found, F.struct(start.alias("start"), end.alias("end"), piece.value.alias("value"))).alias("found"))

    def add_run(state, run):
        done = F.aggregate(run, F.struct(state.at.alias("at"), none.alias("found")), add)
        return F.transform(F.array(done), lambda d: F.struct(d.at.alias("at"), F.array_append(state.runs, d.found).alias("runs")))[0]

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,value:string>>>").alias("runs"))
    return F.filter(F.flatten(F.aggregate(runs, start, add_run).runs), lambda m: m.value.isNotNull())


def window_entropy(value: Column, kind: CharacterClass) -> Column:
    """The greatest Shannon entropy of any ``window`` characters of ``value``, in bits; 0 if it is shorter.

    A window moves by one character, so only the counts of the character that enters and of
    the one that leaves change, and with them two terms of the sum of ``n * log2(n)``.
    """
    width = kind.window
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(width + 2)])

    def move(chars):
        def step(state, t):
            here = F.instr(F.lit(kind.alphabet), F.get(chars, t))
            gone = F.when(t >= width, F.instr(F.lit(kind.alphabet), F.get(chars, t - width))).otherwise(0)

            def moved(now, left):
                more, less = F.get(state.counts, now), F.get(state.counts, left)
                change = F.get(terms, more + 1) - F.get(terms, more) + F.when(left > 0, F.get(terms, less - 1) - F.get(terms, less)).otherwise(0.0)
                total = state.total + F.when(now == left, 0.0).otherwise(change)
                counts = F.transform(state.counts, lambda n, i: n + (i == now).cast("int") - ((i == left) & (left > 0)).cast("int"))
                best = F.when(t >= width - 1, F.greatest(state.best, F.lit(math.log2(width)) - total / width)).otherwise(state.best)
                return F.struct(counts.alias("counts"), total.alias("total"), best.alias("best"))

            return F.transform(F.array(F.struct(here.alias("here"), gone.alias("gone"))), lambda x: moved(x.here, x.gone))[0]

        empty = F.struct(F.array_repeat(F.lit(0), len(kind.alphabet) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), empty, step).best

    return F.when(F.length(value) >= width, F.transform(F.array(F.regexp_extract_all(value, F.lit("."), F.lit(0))), move)[0]).otherwise(0.0)


def _is_random(kind: CharacterClass, allowed: Sequence[str]):
    """Whether a match has the entropy of its class and is not allowed."""
    def test(m):
        # Fewer different characters than this cannot reach the entropy.
        worth = F.size(F.array_distinct(F.regexp_extract_all(m.value, F.lit("."), F.lit(0)))) >= math.ceil(2**kind.bits)
        for pattern in allowed:
            worth = worth & ~m.value.rlike(pattern)
        return F.when(worth, window_entropy(m.value, kind) >= kind.bits).otherwise(False)

    return test


def find_secrets(docs: DataFrame, classes: Sequence[CharacterClass] = CLASSES, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Every row of ``docs`` with the secrets in its ``text``.

    Adds ``secrets`` in place of a column of this name: ``kind``, ``start``, ``end`` (exclusive,
    in code points) and ``value``, by start and then by kind. ``assign``, ``access`` and ``hex``
    are known forms and always reported. Other strings of a character class are reported if
    their entropy is high and no pattern in ``allowed`` is found in them. One string can be
    found under several kinds. A null or empty text has no secrets; repeated rows are judged
    alike.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kinds = [*KNOWN_FORMS, *[c.kind for c in classes]]

    def named(places, kind):
        return F.transform(places, lambda m: F.struct(m.start.alias("start"), F.lit(kinds.index(kind)).alias("order"), m.end.alias("end"), m.value.alias("value")))

    assigned = F.filter(_places(text, ASSIGNMENT), lambda m: F.length(F.regexp_extract(m.value, ASSIGNMENT, 2)) >= ASSIGNED_CHARS)
    found = [named(assigned, "assign"), named(_places(text, ACCESS_KEY), "access"), named(_places(text, LONG_HEX), "hex")]
    for c in classes:
        found.append(named(F.filter(_places(text, c.pattern), _is_random(c, allowed)), c.kind))
    names = F.array(*map(F.lit, kinds))
    return docs.withColumn("secrets", F.transform(F.array_sort(F.concat(*found)), lambda m: F.struct(
        F.get(names, m.order).alias("kind"), m.start.alias("start"), m.end.alias("end"), m.value.alias("value"))))
