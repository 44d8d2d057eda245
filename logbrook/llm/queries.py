"""The operators applied to the tables of a data folder.

Each function takes (spark, data_dir) and returns a DataFrame over the whole
table: one row per document or conversation unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook.llm.bytes_dedup import strip_repeated_bytes
from logbrook.llm.exact import DigestIndex
from logbrook.llm.leaks import find_leaks
from logbrook.llm.mixing import mix_sources, tempered_rates
from logbrook.llm.passages import strip_repeated_passages
from logbrook.llm.pieces import decode_ids, encode_texts
from logbrook.llm.quality import held_out, train_quality
from logbrook.llm.secrets import find_secrets, train_tagger
from logbrook.llm.simhash import near_duplicates
from logbrook.llm.tokens import count_tokens, load_pieces
from logbrook.session import read_table


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents: (doc_id, fingerprint, component_id)."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents: (doc_id, keep_id, group_size, kept, text_sha256)."""
    rows = DigestIndex(spark).add(read_table(spark, data_dir, "documents"))
    return rows.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of documents: (doc_id, held_out, score, predicted)."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return model.score(docs).select(
        F.col("id").alias("doc_id"),
        held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that each source weighs as the square root of its size, shuffled.

    Returns the columns of documents and copy_number.
    """
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, tempered_rates(docs), copy_col="copy_number")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents: one row of (doc_id, item_id, edits) for each."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "edits")


def default_model() -> str:
    """piece_bpe_32k.model in the folder that the environment variable TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give model_path, or name the folder of piece_bpe_32k.model in TOKENIZER_DIR")
    return os.path.join(folder, "piece_bpe_32k.model")


def token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of documents: (doc_id, n_tokens).

    ``model_path`` names a sentencepiece model, by default ``default_model()``.
    """
    found = count_tokens(read_table(spark, data_dir, "documents"), load_pieces(model_path or default_model()))
    return found.withColumnRenamed("id", "doc_id")


def token_ids(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Documents as ids of a sentencepiece model and back: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    The digests are those of the comma-joined ids and of the text decoded from them.
    """
    path = model_path or default_model()
    found = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), path), path)
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in documents: pattern counts, a digest of the pattern spans, and all spans.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 and spans; a span reads
    kind:start:end, and spans are joined by commas.
    """
    docs = read_table(spark, data_dir, "documents")
    found = find_secrets(docs, train_tagger(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "tagged")
    return found.select(
        F.col("id").alias("doc_id"),
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without repeated 200-byte strings: (doc_id, n_bytes, n_removed, n_spans, kept_sha256)."""
    found = strip_repeated_bytes(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without 20-word passages seen earlier: (doc_id, n_words, n_removed, kept_sha256)."""
    found = strip_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
