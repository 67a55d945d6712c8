"""Queries that run each operator on a full table in a data directory, with one summary row per input.

The operators return texts, spans and token ids. These queries reduce them to counts and SHA-256
digests, which are small enough to store and compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    to_json,
    trim,
)

from tallyweir.llm import toxicity
from tallyweir.llm.byte_bpe import encode_and_decode, load_ranks
from tallyweir.llm.chat_format import render_per_participant
from tallyweir.llm.decontamination import find_contamination
from tallyweir.llm.embedding_dedup import cluster_embeddings
from tallyweir.llm.jaccard_join import cluster_by_jaccard
from tallyweir.llm.language_id import fit_language_model, identify_language
from tallyweir.llm.license_scan import find_licenses
from tallyweir.llm.repeated_bytes import remove_repeated_bytes
from tallyweir.llm.repeated_passages import remove_repeated_passages
from tallyweir.llm.training import is_held_out
from tallyweir.sources.files import ClusterPath

SMALL_BYTES_PER_CORE = 8 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id and text of all documents, repartitioning a small table to use every core."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = (ClusterPath(spark, data_dir) / "documents.parquet").size()
    return (
        docs.repartition(n_cores, "doc_id")
        if size_bytes < n_cores * SMALL_BYTES_PER_CORE
        else docs
    )


def token_round_trip(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with ``n_tokens``, digests of the token ids and decoded text, and the ids."""
    return encode_and_decode(docs.select("doc_id", "text"), load_ranks()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary, and decode it again."""
    return token_round_trip(read_texts(spark, data_dir)).drop("token_ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 5-word shingle sets have a Jaccard similarity of at least 0.8."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per document, the removal of 50-word windows that occur in earlier documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalised_text = regexp_replace(
        coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalised_text), 256).alias("kept_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document as a sorted, comma-separated list."""
    docs = read_texts(spark, data_dir)
    licenses_by_doc = find_licenses(docs).groupBy("doc_id")
    licenses_by_doc = licenses_by_doc.agg(
        count("*").alias("n_licenses"),
        array_join(sort_array(collect_list("license")), ",").alias("licenses"),
        F.max("containment").alias("containment"),
    )
    defaults = {"n_licenses": 0, "licenses": "", "containment": 0.0}
    return (
        docs.select("doc_id").join(licenses_by_doc, "doc_id", "left").fillna(defaults)
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with the spans to train on."""
    examples = render_per_participant(read_table(spark, data_dir, "conversations"))
    n_trained_chars = aggregate(
        "mask_spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return examples.withColumns(
        {"n_trained_chars": n_trained_chars, "mask_spans": to_json("mask_spans")}
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks benchmark items, with counts of leaked items and tokens."""
    docs = read_texts(spark, data_dir)
    leaks = find_contamination(docs, read_table(spark, data_dir, "benchmark")).filter(
        "is_leak"
    )
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        lit(True).alias("contaminated"),
        count("*").alias("n_leaks"),
        F.sum("n_tokens").alias("n_leaked_tokens"),
        F.sum("n_changed_slots").alias("n_changed_slots"),
        F.min("item_id").alias("first_item_id"),
    )
    defaults = {
        "contaminated": False,
        "n_leaks": 0,
        "n_leaked_tokens": 0,
        "n_changed_slots": 0,
    }
    return docs.select("doc_id").join(leaks_by_doc, "doc_id", "left").fillna(defaults)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents and predict the language of every document."""
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    return identify_language(read_texts(spark, data_dir), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with a cosine similarity of at least 0.93, keeping one per cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per document, the removal of 50-byte substrings that occur in earlier documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model on 75% of the labels and score every document."""
    scored = toxicity.score_toxicity(
        read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )
