"""Encoding texts into the pieces of a SentencePiece model, and decoding them again."""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_LETTER = r"[^\W\d_²³¹¼-¾]"
_RUNS = re.compile(f"{SPACE}*{_LETTER}+|{SPACE}*(?:(?!{_LETTER})[^{SPACE}])+|{SPACE}+")
#: Words whose pieces a Python worker remembers.
_HELD = 300_000
#: Texts that are cut into words at a time.
_TEXTS = 200
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PieceTable:
    """The pieces of a model: ``score`` and ``id`` by text, and what each id stands for.

    ``merges`` tells how words are cut: True joins neighbours in order of score (byte-pair
    encoding), False takes the cut with the highest sum of scores (unigram).
    """

    pieces: dict[str, tuple[float, int]]
    byte_ids: list[int] | None
    unknown_id: int
    outputs: list[bytes]
    merges: bool = True
    @cached_property
    def levels(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length, the sorted hashes of the pieces and their beginnings, and what a piece costs (not a number: only a beginning)."""
        by_length: list[dict[str, float]] = [{} for _ in range(max(map(len, self.pieces), default=0) + 1)]
        for piece in self.pieces:
            for n in range(1, len(piece)):
                by_length[n].setdefault(piece[:n], np.nan)
        for piece, (score, _) in self.pieces.items():
            by_length[len(piece)][piece] = -score
        levels = []
        for length, costs in enumerate(by_length):
            hashes = np.zeros(len(costs), np.uint64)
            codes = _codes("".join(costs)).reshape(len(costs), length) if length else np.zeros((0, 0), np.uint64)
            for k in range(length):
                hashes = hashes * _FACTOR + codes[:, k]
            order = np.argsort(hashes)
            levels.append((hashes[order], np.array(list(costs.values()), np.float64)[order]))
        return levels

    @cached_property
    def ranked(self) -> np.ndarray:
        return np.unique([-score for score, _ in self.pieces.values()])

    @cached_property
    def remembered(self) -> dict[str, bytes]:
        """Words already encoded; a Python worker keeps them from task to task."""
        return {}

    @property
    def word_pattern(self) -> re.Pattern:
        """Where a text may be cut before it is encoded: where no piece reaches across.

        A space always begins a word. Runs of letters are words of their own unless some piece
        joins a letter and another character.
        """
        if any(len(_WORDS.findall(p)) > 1 for p in self.pieces):
            return re.compile("(?s).+")
        return _WORDS if any(len(_RUNS.findall(p)) > 1 for p in self.pieces) else _RUNS


def load_piece_table(model_file: str) -> PieceTable:
    """Read a ``.model`` file. Models that rewrite the text first are refused, as their rules are not applied here."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    rules, kinds = model.normalizer_spec, proto.ModelProto.SentencePiece
    if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces
            or model.trainer_spec.model_type not in (1, 2) or any(p.type == kinds.USER_DEFINED for p in model.pieces)):
        raise ValueError(f"{model_file} normalises texts or has pieces of the user's own, which is not supported")
    pieces = {p.piece: (p.score, i) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
    octets = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
    of_byte = {i: bytes([b]) for b, i in octets.items()}
    outputs = [of_byte.get(i) or (b"" if p.type == kinds.CONTROL else " ⁇ ".encode() if p.type == kinds.UNKNOWN
                                  else p.piece.replace(SPACE, " ").encode()) for i, p in enumerate(model.pieces)]
    unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
    return PieceTable(pieces, [octets[b] for b in range(256)] if octets else None, unknown, outputs, model.trainer_spec.model_type == 2)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)


def lattice(words: list[str], table: PieceTable) -> list[list[tuple[int, int]]]:
    """For each word, an edge (start, end) for every piece found in it, the best score first and then from the left.

    All substrings of all words are taken length by length and joined to the pieces of that
    length by a 64-bit hash; a substring that no piece begins with is not made longer. Single
    characters are left out of a table that merges, since they are where merging starts.
    """
    codes, sizes = _codes("".join(words)), np.array([len(w) for w in words], np.int64)
    last = np.repeat(np.cumsum(sizes), sizes)
    starts, hashes = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for length, (known, costs) in enumerate(table.levels[1:], 1):
        inside = starts + length <= last[starts]
        starts, hashes = starts[inside], hashes[inside] * _FACTOR + codes[starts[inside] + length - 1]
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[at] == hashes
        starts, hashes, cost = starts[hit], hashes[hit], costs[at[hit]]
        piece = ~np.isnan(cost)
        if length > table.merges:
            found.append((starts[piece], starts[piece] + length, cost[piece]))
    start, end, cost = map(np.concatenate, zip(*found))
    word = np.repeat(np.arange(len(words)), sizes)[start]
    begins = start - (np.cumsum(sizes) - sizes)[word]
    if sizes.max(initial=0) < 1 << 22:  # one number to sort by
        rank = np.searchsorted(table.ranked, cost)
        order = np.argsort((word << 40) | (rank << 22) | begins)
    else:
        order = np.lexsort((begins, cost, word))
    edges = list(zip(begins[order].tolist(), (begins + end - start)[order].tolist()))
    cuts = np.searchsorted(word[order], np.arange(len(words) + 1)).tolist()
    return [edges[a:b] for a, b in zip(cuts, cuts[1:])]


def _merged(word: str, edges: list[tuple[int, int]]) -> list[int]:
    """Cuts of a word after joining neighbours, best score first and from the left.

    A trained piece scores below the pieces that it is built from, so one pass in order of
    score meets each join when its two halves are there.
    """
    following = list(range(1, len(word) + 1))  # where the part that begins here ends; 0 inside a part
    following.append(0)
    for start, end in edges:
        middle = following[start]
        if 0 < middle < end and following[middle] == end:
            following[start], following[middle] = end, 0
    return [i for i, end in enumerate(following) if end]


def _best_path(word: str, edges: list[tuple[int, int]], pieces: dict[str, tuple[float, int]]) -> list[int]:
    """Cuts of a word with the highest sum of scores (Viterbi); a character without a piece costs more than any piece."""
    into: list[list[tuple[float, int]]] = [[] for _ in range(len(word) + 1)]
    for start, end in edges:
        into[end].append((-pieces[word[start:end]][0], start))
    worst = max((cost for ends in into for cost, _ in ends), default=0.0) + 10
    best, came = [0.0], [0]
    for end in range(1, len(word) + 1):
        cost, start = min((best[start] + cost, start) for cost, start in into[end] + [(worst, end - 1)])
        best.append(cost)
        came.append(start)
    cuts, at = [], len(word)
    while at:
        at = came[at]
        cuts.append(at)
    return cuts[::-1]


def encode_words(words: list[str], table: PieceTable) -> list[list[int]]:
    """The ids of each word's pieces; characters without a piece become bytes, or the unknown id."""
    encoded, pieces = [], table.pieces
    for word, edges in zip(words, lattice(words, table)):
        cuts = _merged(word, edges) if table.merges else _best_path(word, edges, pieces)
        cuts.append(len(word))
        ids: list[int] = []
        for start, end in zip(cuts, cuts[1:]):
            part = word[start:end]
            if part in pieces:
                ids.append(pieces[part][1])
            elif table.byte_ids:
                ids += [table.byte_ids[b] for b in part.encode()]
            else:
                ids.append(table.unknown_id)
        encoded.append(ids)
    return encoded


def _packed(texts: list[str | None], table: PieceTable) -> list[bytes]:
    """The ids of each text as packed 32-bit numbers."""
    find, known = table.word_pattern.findall, table.remembered
    words = [find(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
    new = list(set(chain.from_iterable(words)).difference(known))
    if len(known) + len(new) > _HELD:
        known.clear()
        new = list(set(chain.from_iterable(words)))
    known.update(zip(new, (array("i", ids).tobytes() for ids in encode_words(new, table))))
    return [b"".join(map(known.__getitem__, w)) for w in words]


def encode_texts(docs: DataFrame, table: PieceTable, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id`` and ``ids``, the model's piece ids, for every row.

    Whole texts are encoded. Each word is a lattice of the pieces it contains, and the cut is a
    fold over its edges. Words are encoded once while they are remembered. An empty
    text gives an empty list, a null text null. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            packed = [p for at in range(0, len(texts), _TEXTS) for p in _packed(texts[at:at + _TEXTS], shared.value)]
            ends = np.cumsum([0] + [len(p) // 4 for p in packed]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            ids = pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([t is None for t in texts]))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """Add ``text``, what ``ids`` stand for, to each row of ``doc_id`` and ``ids``; null stays null."""
    shared = encoded.sparkSession.sparkContext.broadcast(table.outputs)

    def run(batches):
        output = shared.value.__getitem__
        for batch in batches:
            lists = batch.column(1)
            ids, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_pylist()
            ends = accumulate(n or 0 for n in sizes)
            texts = [None if n is None else b"".join(map(output, ids[end - n:end].tolist())).decode("utf-8", "replace").removeprefix(" ")
                     for n, end in zip(sizes, ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
