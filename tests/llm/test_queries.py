"""Validate queries on the sample tables against SQL, plain Python or held-out labels."""

import hashlib
import struct
import zlib
from functools import cache

import pyarrow.parquet as pq
import pytest

from tallyweir.llm import queries, queries_sql
from tests.llm.test_byte_bpe import vocabulary
from tests.llm.test_repeats import bytes_of, compute_expected_removals
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture
def folder(sample_data):
    return str(sample_data / "sf0.01")


@cache
def column(folder, table, name) -> dict:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[name].to_pylist()))


def sha256(data) -> str:
    return hashlib.sha256(bytes(data)).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.repeated_passage_report, queries_sql.WORDS_LEFT_AFTER_REPEATS),
        (queries.near_duplicate_embeddings, queries_sql.NEAR_DUPLICATE_EMBEDDINGS),
    ],
    ids=["documents", "passages", "embeddings"],
)
def test_query_matches_sql(spark, folder, query, sql):
    assert assert_matches_sql(query(spark, folder), folder, sql) > 0


def test_repeated_bytes_report_matches_brute_force(spark, sample_data):
    folder = str(sample_data / "sf0.001")
    removals = compute_expected_removals(
        column(folder, "documents", "text").items(), bytes_of, 50
    )
    expected = [
        (*id_and_counts, len(spans), sha256(retained))
        for *id_and_counts, spans, retained in removals
    ]
    assert_rows_equal(queries.repeated_bytes_report(spark, folder), expected)


def test_token_report_matches_reference_tokenizer(spark, folder):
    def compute_count_and_digests(text):
        token_ids = vocabulary()[2].encode_ordinary(text)
        return (
            len(token_ids),
            sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            sha256(text.encode()),
        )

    texts = column(folder, "documents", "text")
    assert_rows_equal(
        queries.token_report(spark, folder),
        [(n, *compute_count_and_digests(texts[n])) for n in texts],
    )


def test_license_report_matches_substring_search(spark, folder):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    texts = column(folder, "documents", "text")
    expected = [
        (n, ",".join(spdx_id for spdx_id in phrases if phrases[spdx_id] in texts[n]))
        for n in texts
    ]
    assert_rows_equal(
        queries.license_report(spark, folder).select("doc_id", "licenses"), expected
    )


def test_contamination_report_matches_substring_search(spark, folder):
    def normalize_text(text):
        return " ".join(text.lower().split())

    benchmark_items = list(
        map(normalize_text, column(folder, "benchmark", "text").values())
    )
    texts = {
        n: normalize_text(text)
        for n, text in column(folder, "documents", "text").items()
    }
    expected = [(n, any(item in texts[n] for item in benchmark_items)) for n in texts]
    report_df = queries.contamination_report(spark, folder)
    assert_rows_equal(report_df.select("doc_id", "contaminated"), expected)


def test_trained_chars_count_each_non_system_turn_once(spark, folder):
    turns = (
        pq.read_table(f"{folder}/conversations.parquet").to_pandas().drop_duplicates()
    )
    expected_chars = sum(
        len(text + "<|im_end|>") for text in turns.text[turns.role != "system"]
    )
    assert_rows_equal(
        queries.chat_examples(spark, folder).groupBy().sum("n_trained_chars"),
        [(expected_chars,)],
    )


def test_language_accuracy_on_held_out_documents(spark, folder):
    labels = column(folder, "documents", "lang")
    predictions = queries.language_report(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    labels = column(folder, "labels", "toxic")
    predictions = queries.toxicity_report(spark, folder).where("held_out").collect()
    flagged_ids = {
        row.doc_id for row in predictions if row.predicted and row.doc_id in labels
    }
    toxic_ids = {row.doc_id for row in predictions if labels.get(row.doc_id)}
    assert len(flagged_ids & toxic_ids) > 0.9 * max(len(flagged_ids), len(toxic_ids))
