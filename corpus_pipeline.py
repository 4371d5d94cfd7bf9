"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last return ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. Every stage drops
rows with a null ``doc_id``, ignores extra columns, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from mailtide.llm.corpus import build_id_lookup
from mailtide.llm.decontamination import find_contamination
from mailtide.llm.language import fit_language_model
from mailtide.llm.near_dedup import cluster_near_duplicates
from mailtide.llm.queries import build_packed_pieces, read_table
from mailtide.llm.suffix_dedup import remove_repeated_bytes
from mailtide.operators.frames import aggregate, spread
from mailtide.sources.scratch import ScratchDir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language and set ``lang`` to the predicted language.

    Null texts and texts with no letters are also dropped. Duplicate rows get the same prediction.
    """
    verdict = fit_language_model(docs).verdict(spark, col("text"))
    accepted_df = (
        spread(_select_docs_with_id(docs))
        .withColumn("verdict", verdict)
        .filter("not verdict.rejected")
    )
    return accepted_df.withColumn("lang", col("verdict.lang_pred")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each near-duplicate cluster.

    Among rows that share an ID, the first in text order is kept. Null and empty texts are never
    treated as near-duplicates and are retained.
    """
    id_counts_df = aggregate(
        cluster_near_duplicates(docs), ["doc_id", "kept"], "count(*) as n_rows"
    )
    valid_df = _select_docs_with_id(docs)
    duplicate_ids_df = build_id_lookup(id_counts_df.filter("not kept or n_rows > 1"))
    duplicate_rows_df = valid_df.join(
        duplicate_ids_df.filter("kept"), "doc_id", "left_semi"
    )
    first_row = F.min(struct(*COLUMNS)).alias("first")
    deduped_df = duplicate_rows_df.groupBy("doc_id").agg(first_row).select("first.*")
    return valid_df.join(duplicate_ids_df, "doc_id", "left_anti").union(deduped_df)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring and drop documents that become empty.

    This also drops duplicate rows. Texts with nothing to remove, including null and empty texts,
    pass through unchanged.
    """
    valid_df = _select_docs_with_id(docs).withColumn(
        "has_text", col("text").isNotNull()
    )
    deduped_df = remove_repeated_bytes(
        valid_df, whole_characters=True, carry=[*COLUMNS[2:], "has_text"]
    )
    return deduped_df.filter("length(kept) > 0 or n_bytes = 0").selectExpr(
        "doc_id",
        "if(carried.has_text, string(kept), null) as text",
        "carried.lang",
        "carried.source",
        "if(size(spans) = 0, carried.n_chars, length(string(kept))) as n_chars",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for IDs whose text shares an n-gram with the benchmark. Null texts are kept."""
    matches_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    contaminated_ids_df = build_id_lookup(
        matches_df.filter("size(hit_words) > 0").select("doc_id")
    )
    return _select_docs_with_id(docs).join(contaminated_ids_df, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences. Null or empty text yields one EOS token."""
    return build_packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    scratch = ScratchDir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs


def _select_docs_with_id(docs: DataFrame) -> DataFrame:
    return docs.select(COLUMNS).filter("doc_id is not null")
