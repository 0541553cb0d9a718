"""Corpus jobs over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.decontaminate import find_benchmark_items
from cohortkit.llm.language_id import predict_language, train_language_model
from cohortkit.llm.line_dedup import drop_shared_lines
from cohortkit.llm.merkle import fold, merkle_manifest, row_leaf, siblings_digest
from cohortkit.llm.pieces import PieceTable, decode_ids, encode_texts, load_piece_table
from cohortkit.llm.quality import quality_score, train_quality_model
from cohortkit.llm.resampling import resample_by_importance
from cohortkit.llm.secret_scan import KNOWN_FORMS, find_secrets
from cohortkit.llm.sharding import shuffle_into_shards
from cohortkit.llm.simhash import simhash_groups
from cohortkit.llm.suffix_dedup import drop_repeated_passages
from cohortkit.llm.tables import read_table
from cohortkit.llm.vector_dedup import near_vectors

SHARDS = 24
#: Documents with a lower probability of being good are rejected.
GOOD = 0.5
PIECE_MODEL = "piece_bpe_32k.model"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-identical documents by SimHash fingerprints at three or fewer different bits."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that several documents share, all but those of the smallest id, and digest what is left."""
    left = drop_shared_lines(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def random_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 24 random shards with row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = shuffle_into_shards(rows, SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from a model of four fifths of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out))
    return predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that hold a benchmark item, word for word or with other numbers, names or units."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and tell which ones to keep: well written and not toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", quality_score(docs, model).alias("score")).withColumn("keep", F.col("score") >= GOOD)


def piece_table(tokenizer_dir: str | None = None) -> PieceTable:
    """The SentencePiece model in ``tokenizer_dir``, by default the folder named by ``TOKENIZER_DIR``."""
    return load_piece_table(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again."""
    table = piece_table()
    return decode_ids(encode_texts(read_table(spark, data_dir, "documents"), table), table)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings of one label with a cosine of 0.98 or more; the smallest id of each group is kept."""
    found = near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 400 bytes or more that occurs more than once, all copies included."""
    left = drop_repeated_passages(read_table(spark, data_dir, "documents"), keep_first=False)
    # A cut can fall within a character; what is left of one is shown as a replacement character.
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, with better chances for those that resemble the benchmark texts."""
    return resample_by_importance(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place the secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def places(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s.kind.isin(KNOWN_FORMS))
    return found.select("doc_id", *map(count, KNOWN_FORMS), F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of all documents and show that it notices lost line breaks.

    Every second document, by the checksum of its id, is checked against the root as if its
    text had lost its line breaks, the others as they are.
    """
    docs = read_table(spark, data_dir, "documents")
    plain = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = row_leaf([*plain, F.col("text")])
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    seen = F.when(damaged & F.contains("text", F.lit("\n")), row_leaf([*plain, F.replace("text", F.lit("\n"), F.lit(""))])).otherwise(F.col("digest"))
    leaves = docs.withColumn("digest", leaf).select("doc_id", "source", "digest", seen.alias("seen"))
    manifest = merkle_manifest(leaves, "source", "doc_id").withColumn("folded_root", fold(F.col("seen"), F.col("path")))
    return manifest.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
                           "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
