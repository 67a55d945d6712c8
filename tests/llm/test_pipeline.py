"""End-to-end pipeline tests with a case for each stage. All texts and insults are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_alphabetic_words
from tests.llm.test_byte_bpe import vocabulary

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, row string, n_chars bigint, n_words string"
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(texts, labels, benchmark_items):
        docs = [
            (doc_id, text, None, "r", text and len(text) or 0, "w")
            for doc_id, text in texts
        ]
        for name, rows, schema in [
            ("documents", docs, CORPUS_SCHEMA),
            ("labels", labels, "doc_id bigint, toxic int"),
            ("benchmark", benchmark_items, "item_id bigint, text string"),
        ]:
            spark.createDataFrame(rows, schema).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_expected_documents(spark, tables):
    def generate_text(num_words):
        return " ".join(generate_alphabetic_words(rng, num_words))

    rng = random.Random(0)
    texts = {n: generate_text(20 + n) + " you idiot" * (n % 4 == 0) for n in range(200)}
    labels = [(n, int(n % 4 == 0)) for n in range(150)]
    benchmark_text = generate_text(20)
    passage = generate_text(60)
    unique_text = generate_text(99)
    texts |= {
        200: texts[199],
        201: f"{texts[198]} more",
        202: f"{generate_text(99)} {passage}",
    }
    texts |= {
        203: f"{passage} {unique_text}",
        204: passage,
        205: f"{generate_text(30)} {benchmark_text}",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS[:4], 300))
    data_dir = tables([*texts.items(), (None, "no id")], labels, [(1, benchmark_text)])

    result_df = corpus_pipeline.run_pipeline(spark, data_dir, f"{data_dir}/out")
    stage_dfs = [spark.read.parquet(f"{data_dir}/out/{name}") for name in STAGE_NAMES]
    retained_ids = [
        {*texts, None},
        *({row.doc_id for row in df.collect()} for df in stage_dfs),
    ]
    removed_ids = [
        before - after for before, after in zip(retained_ids, retained_ids[1:])
    ]
    assert removed_ids == [set(range(0, 200, 4)), {200, 201}, {204}, {205}, set()]
    assert all(
        df.schema == spark.createDataFrame([], CORPUS_SCHEMA).schema
        for df in stage_dfs[:-1]
    )

    texts |= {203: unique_text, None: "no id"}
    for row in stage_dfs[-2].collect():
        assert row[1:] == (texts[row.doc_id], None, "r", len(row.text or ""), "w")
    for row in result_df.collect():
        assert row.token_ids == vocabulary()[2].encode_ordinary(texts[row.doc_id] or "")
    assert (
        corpus_pipeline.run_pipeline(spark, data_dir, f"{data_dir}/out").inputFiles()
        == result_df.inputFiles()
    )


def test_empty_tables(spark, tables):
    assert corpus_pipeline.run_pipeline(spark, tables([], [], [])).collect() == []
