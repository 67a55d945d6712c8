"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenise raw documents.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tallyweir.llm.decontamination import drop_contaminated
from tallyweir.llm.jaccard_join import drop_near_duplicates
from tallyweir.llm.queries import read_table, token_round_trip, train_toxicity_model
from tallyweir.llm.repeated_passages import remove_repeated_passages
from tallyweir.llm.toxicity import drop_toxic
from tallyweir.session import new_shared_dir
from tallyweir.sources.files import ClusterPath


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop documents scoring 0.3 or higher."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, dropping any document this empties."""
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    is_unchanged = col("n_removed") == 0
    updated_cols = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words"))).select(
        *(updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text."""
    return token_round_trip(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("ngram_jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", reject_contaminated),
    ("byte_bpe", tokenise),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet to ``out_dir`` (by default a new directory under
    ``spark.checkpoint.dir``) and read back by the next. A stage's directory appears only once it is
    complete, so rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    output_path = ClusterPath(spark, out_dir or new_shared_dir(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = output_path / name
        if not stage_path.exists():
            stage_path.publish_rows(stage(spark, docs, sf_dir))
        docs = spark.read.parquet(stage_path.path)
    return docs
