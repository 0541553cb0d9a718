import os
from itertools import combinations

import pytest
import sentencepiece

from cohortkit.llm.jobs import PIECE_MODEL, piece_table
from cohortkit.llm.pieces import PieceTable, decode_ids, encode_texts, encode_words

TEXTS = [None, "", " ", "  a  b ", "Hello, world!", "tab\there\nnew\r\n", "naïve café", "x²." * 3, "日本語のテキスト", "😀 emoji\x00", "a" * 5000,
         "1234.56 km", "<s>not a mark</s>", "éclair", "word " * 30000]


def test_equals_the_library_and_decodes_again(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    table = piece_table()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in decode_ids(encode_texts(docs, table), table).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i].ids == (None if text is None else library.encode(text))
        assert found[i].text == text
    assert encode_texts(docs.limit(0), table).count() == 0


def test_every_document_equals_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in encode_texts(docs, piece_table()).collect():
        assert row.ids == library.encode(texts[row.doc_id])


@pytest.mark.parametrize("word", ["abab", "aabba", "bbbb", "a", "abcab"])
def test_unigram_takes_the_best_of_all_cuts(word):
    scores = {"a": -3.0, "b": -2.5, "ab": -4.1, "ba": -4.0, "aba": -6.2, "bb": -5.5}
    table = PieceTable({p: (s, i + 1) for i, (p, s) in enumerate(scores.items())}, None, 0, [], merges=False)
    worst = 10 + max(-scores[p] for p in scores if p in word)
    best = min((sum(-scores[p] if p in scores else worst for p in parts), parts)
               for n in range(len(word)) for cuts in combinations(range(1, len(word)), n)
               for parts in [[word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]]
               if all(p in scores or len(p) == 1 for p in parts))
    found = encode_words([word], table)[0]
    names = {i + 1: p for i, p in enumerate(scores)}
    assert sum(-scores[names[i]] if i else worst for i in found) == pytest.approx(best[0])
