"""Queries that run each corpus operator on a data folder's full tables and summarize its output.

The folder contains ``documents`` (``doc_id``, ``text``, ``lang``), ``benchmark`` (``item_id``,
``text``) and ``labels`` (``doc_id``, ``quality``, ``toxic``), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from mailtide.llm.decontamination import find_contamination
from mailtide.llm.language import fit_language_model, identify_languages
from mailtide.llm.near_dedup import cluster_near_duplicates
from mailtide.llm.packing import pack_documents
from mailtide.llm.quality import fit_quality_model, score_quality
from mailtide.llm.spot_signatures import edit_sensitivity
from mailtide.llm.substring_dedup import remove_repeated_windows
from mailtide.llm.suffix_dedup import remove_repeated_bytes
from mailtide.llm.token_store import read_documents, write_token_store
from mailtide.llm.tokens import resolve_tokenizer_path
from mailtide.llm.toxicity import fit_toxicity_model, score_toxicity
from mailtide.sources.scratch import resolve_job_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and return per-document statistics."""
    docs = read_table(spark, sf_dir, "documents")
    return remove_repeated_bytes(docs, window_bytes=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) as n_removed",
        "cast(size(spans) as bigint) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items matched."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).selectExpr(
        "doc_id",
        "n_words",
        "cast(size(hit_words) as bigint) as n_hit",
        "cast(size(item_ids) as bigint) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "size(hit_words) > 0 as contaminated",
    )


def token_grammar(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write all token ids to a compressed store, then read back and checksum each document."""
    docs = read_table(spark, sf_dir, "documents")
    store_path = resolve_job_folder(spark, out)
    write_token_store(docs, store_path, resolve_tokenizer_path(TOKENIZER), END_ID)
    stored_docs = read_documents(spark, store_path)
    return stored_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) as ids_crc32"
    )


def packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 4,096-token sequences."""
    return build_packed_pieces(read_table(spark, sf_dir, "documents")).drop("ids")


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning pieces with token ids and checksums."""
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), END_ID, capacity=4096
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) as ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return per-document statistics."""
    deduped = remove_repeated_windows(
        read_table(spark, sf_dir, "documents"), window_words=13
    )
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) as kept_sha256"
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    docs = read_table(spark, sf_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=5, min_percent=75)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 25% from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each document's fingerprint with those of a half-edited copy and the next document."""
    return edit_sensitivity(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "cast(length(text) as bigint) as n_chars",
        "sha2(edited_text, 256) as edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 25% from training."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    held_out = _in_fold(2, of=4)
    model = fit_quality_model(docs, labels.filter(~held_out))
    return _decide(score_quality(docs, model), held_out, threshold=0.7)


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the toxicity of every document, holding out 20% from training."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(docs, labels.filter(~held_out))
    return _decide(score_toxicity(docs, model), held_out, threshold=0.5)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _decide(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
