"""Test the pipeline on injected and edge-case documents, and every query on the smallest dataset."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from mailtide.llm import queries, sql
from mailtide.sources.scratch import ScratchDir
from tests.helpers import run_sql
from tests.llm import brute_force
from tests.llm.corpora import apply_random_edits, make_documents_df, generate_text

PASSAGE = generate_text("passage", 60)
QUESTION = generate_text("question", 15)
CLEAN_DOCS = {n: generate_text(n, 40 + n) for n in range(100)} | {
    100: generate_text("long", 30_000)
}
# Synthetic documents, each of which a specific stage must drop or clean.
INJECTED_DOCS = {
    200: None,
    201: "",
    202: generate_text("foreign", 90).translate({c: c + 975 for c in range(97, 123)}),
    300: CLEAN_DOCS[70],
    301: apply_random_edits(CLEAN_DOCS[90], 1, 1),
    400: f"{generate_text('left', 70)}1{PASSAGE}",
    401: f"{PASSAGE}2{generate_text('right', 70)}",
    402: PASSAGE,
    500: f"{generate_text('leak', 60)} {QUESTION}",
}
QUERIES = """
    near_dedup suffix_dedup decontamination token_grammar packing substring_dedup language_id
    fingerprints quality toxicity
""".split()


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    pd.DataFrame({"item_id": [1], "text": [QUESTION]}).to_parquet(
        path / "benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_only_expected_content(spark, folder, encode):
    expected_docs, dropped_ids_by_stage = CLEAN_DOCS | INJECTED_DOCS, [
        (200, 201, 202),
        (300, 301),
        [402],
        [500],
    ]
    rows = [
        (i, text, "en" if i % 9 and i != 202 else None)
        for i, text in expected_docs.items()
    ]
    docs = make_documents_df(
        spark, [*rows, rows[5], (None, CLEAN_DOCS[6], "en")], "lang", "source"
    )
    docs = docs.selectExpr("*", "bigint(length(text)) as n_chars")
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = ScratchDir(spark).store(stage(spark, docs, folder))
        expected_docs = {
            doc_id: text
            for doc_id, text in expected_docs.items()
            if doc_id not in dropped_ids
        }
        assert docs.columns == corpus_pipeline.COLUMNS
        assert {row.doc_id for row in docs.collect()} == expected_docs.keys()
    texts = {
        doc_id: text.replace(PASSAGE, "") for doc_id, text in expected_docs.items()
    }
    assert sorted(docs.collect()) == [
        (i, text, "en", None, len(text)) for i, text in texts.items()
    ]
    chunks = sorted(corpus_pipeline.pack_sequences(spark, docs, folder).collect())
    expected_token_ids = [
        token_id for text in texts.values() for token_id in encode(text)
    ]
    assert zlib.crc32(b"".join(chunk.ids for chunk in chunks)) == crc32(
        expected_token_ids
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[1:4]))
def test_downstream_filters_preserve_null_and_empty_texts(spark, folder, stage):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, "", "en", "web", 0),
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = spark.createDataFrame([*rows, (None, "no id", "en", "web", 5)], schema)
    conflicting_df = docs.selectExpr(
        "*", "1 as place", "2 as kept", "3 as has_text", "4 as hit_words"
    )
    assert (
        sorted(
            dict(corpus_pipeline.STAGES)[stage](spark, conflicting_df, folder).collect()
        )
        == rows
    )


def test_empty_corpus_produces_no_sequences(spark, folder, no_docs):
    typed_df = no_docs.withColumn("n_chars", no_docs.n_chars.cast("bigint"))
    typed_df.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


@pytest.fixture(scope="module")
def result(spark, data_root):
    def run_query(name):
        return sorted(
            getattr(queries, name)(spark, str(data_root / "sf0.001")).collect()
        )

    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in QUERIES}
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def table(data_root):
    def read_id_value_pairs(name, column):
        df = pd.read_parquet(data_root / "sf0.001" / f"{name}.parquet")
        return sorted(zip(df.iloc[:, 0], df[column]))

    return read_id_value_pairs


class TestQueries:
    def test_dedup_digests_match_brute_force(self, result, table):
        docs = table("documents", "text")
        assert result("suffix_dedup") == [
            (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), sha256(kept_bytes))
            for doc_id, n_bytes, spans, kept_bytes in brute_force.repeated_bytes(
                docs, 200
            )
        ]
        expected = brute_force.repeated_windows(docs, 13)
        assert result("substring_dedup") == [
            (*row[:3], sha256(row[3])) for row in expected
        ]

    def test_decontamination_digests_match_brute_force(self, result, table):
        docs = table("documents", "text")
        items = table("benchmark", "text")
        expected = brute_force.contamination(docs, items, 10)
        assert result("decontamination") == [
            (
                doc_id,
                n_words,
                len(hits),
                len(item_ids),
                sha256(",".join(item_ids)),
                bool(hits),
            )
            for doc_id, n_words, hits, item_ids in expected
        ]

    @pytest.mark.parametrize(
        "name", ["decontamination", "substring_dedup", "near_dedup"]
    )
    def test_query_matches_reference_sql(self, result, data_root, name):
        expected = run_sql(sql.load_sql(name), data_root / "sf0.001").sort_by("doc_id")
        assert [row.asDict() for row in result(name)] == expected.to_pylist()

    def test_near_duplicate_clusters_match_brute_force(self, result, table):
        shingle_sets = [
            (i, brute_force.make_shingles(text))
            for i, text in table("documents", "text")
        ]
        components = {row.doc_id: row.component_id for row in result("near_dedup")}
        assert components == brute_force.similarity_components(shingle_sets, 75)

    def test_token_id_checksums_match_reference_tokenizer(self, result, table, encode):
        ids = {doc_id: encode(text) for doc_id, text in table("documents", "text")}
        assert [row.ids_crc32 for row in result("token_grammar")] == list(
            map(crc32, ids.values())
        )
        for chunk in result("packing"):
            assert chunk.ids_crc32 == crc32(
                ids[chunk.doc_id][chunk.start :][: chunk.length]
            )
        assert sum(chunk.length for chunk in result("packing")) == sum(
            map(len, ids.values())
        )

    def test_fingerprint_is_more_similar_to_edited_text_than_next_document(
        self, result
    ):
        assert (
            np.mean([row.near_edited > row.near_next for row in result("fingerprints")])
            > 0.95
        )

    @pytest.mark.parametrize(
        ("name", "truth", "fold", "least"),
        [
            ("language_id", ("documents", "lang"), (4, 2), 0.95),
            ("quality", ("labels", "quality"), (4, 2), 0.8),
            ("toxicity", ("labels", "toxic"), (5, 0), 0.8),
        ],
    )
    def test_held_out_split_and_accuracy(self, result, table, name, truth, fold, least):
        labels, rows = dict(table(*truth)), result(name)
        held_out_mask = [
            zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1] for row in rows
        ]
        assert [row.held_out for row in rows] == held_out_mask
        prediction_col = "lang_pred" if name == "language_id" else "predicted"
        held_out = [row for row in rows if row.held_out and row.doc_id in labels]
        assert (
            np.mean([row[prediction_col] == labels[row.doc_id] for row in held_out])
            >= least
        )


def test_near_dedup_does_not_broadcast_index_keys(spark, broadcast_keys):
    docs = make_documents_df(
        spark,
        [(1, CLEAN_DOCS[90]), (2, INJECTED_DOCS[301])],
        "lang",
        "source",
        "n_chars",
    )
    deduplicated_df = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert [row.doc_id for row in deduplicated_df.collect()] == [1]
    assert "key" not in broadcast_keys
