"""Tests for physical plans: column pruning, shuffle counts and broadcast joins."""

import re

import pytest
from pyspark.sql.functions import array_repeat, col, lit, struct, when

from tallyweir.operators.interval_join import prefilter_by_buckets, interval_join
from tallyweir.operators.lateness import split_late_records
from tallyweir.operators.records import decode
from tallyweir.operators.skew import MAX_BROADCAST_BYTES, lookup_join
from tallyweir.plans import changelogs, joins, objects, readers, records, words
from tallyweir.plans.places import Inputs
from tallyweir.session import default_settings
from tests.support import assert_rows_equal, to_row_multiset

KEY, VALUE = "record_key", "record_value"


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_payload_columns(plan: str) -> set[str]:
    return set(re.findall(r"record_\w+", "".join(re.findall("ReadSchema.*", plan))))


@pytest.mark.parametrize(
    ("job", "most_shuffles", "payload"),
    [
        (records.count_by_key, 1, {KEY, VALUE}),
        (words.unshared_words, 1, {VALUE}),
        (words.tokenize_lines, 1, {KEY, VALUE}),
        (words.word_count_merged_updates, 2, {VALUE}),
        (changelogs.count_tables_join, 1, {KEY, VALUE}),
        (changelogs.changelog_regressions, 1, {KEY, VALUE}),
        (changelogs.count_tables_join_history, 1, {KEY, VALUE}),
        (objects.json_reject_report, 3, {VALUE}),
        (joins.window_join_fanout, 3, {KEY, VALUE}),
        (joins.distinct_keys_approx, 3, {KEY}),
        (joins.late_records, 4, set()),
        (readers.delivery_report, 2, set()),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_prune_columns_and_limit_shuffles(
    spark, sample_data, plan_of, job, most_shuffles, payload
):
    plan = plan_of(job(spark, sample_data / "sf0.001"))
    assert 1 <= count_shuffles(plan) <= most_shuffles
    assert get_scanned_payload_columns(plan) == payload
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan)


def test_word_counts_are_partially_aggregated_before_shuffle(
    spark, sample_data, plan_of
):
    plan = plan_of(words.unshared_words(spark, sample_data / "sf0.001"))
    assert plan.index("partial_count") < plan.index("hashpartitioning(word")


def test_word_count_history_explodes_lines_after_last_shuffle(
    spark, sample_data, plan_of
):
    top_down_plan = plan_of(words.word_count_history(spark, sample_data / "sf0.001"))
    assert top_down_plan.index("Generate") < top_down_plan.index("Exchange")


def test_interval_join_is_equi_join_on_key_and_time_bucket(spark, sample_data, plan_of):
    inputs = Inputs(spark, sample_data / "sf0.001")
    plan = plan_of(
        interval_join(inputs.text("left_records"), inputs.text("right_records"))
    )
    assert re.search(r"Left keys \[2\]: \[key#\d+, cell#", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_uses_salting_above_broadcast_limit(spark, plan_of, how):
    key = when(col("id") % 4 > 0, 0).otherwise(col("id"))
    skewed_df = spark.range(0, 60_000, numPartitions=16).withColumn("key", key)
    lookup_df = spark.range(0, 1000, 3).select(
        col("id").alias("key"), lit("x").alias("label")
    )
    assert "BroadcastHashJoin" in plan_of(
        lookup_join(skewed_df, lookup_df, ["key"], how)
    )
    with default_settings(spark, {MAX_BROADCAST_BYTES.key: "1000"}):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    plan = plan_of(joined_df)
    assert "Broadcast" not in plan and "_salt" in plan
    assert_rows_equal(joined_df, to_row_multiset(skewed_df.join(lookup_df, "key", how)))


def test_nested_columns_count_towards_the_broadcast_limit(spark, plan_of):
    lookup_df = spark.range(1).withColumn(
        "load", array_repeat(struct(lit("x" * 100)), 20)
    )
    with default_settings(spark, {MAX_BROADCAST_BYTES.key: "2000"}):
        assert "Broadcast" not in plan_of(
            lookup_join(spark.range(5), lookup_df, ["id"])
        )


def test_late_record_split_and_prefilter_avoid_full_shuffle(
    spark, sample_data, plan_of
):
    inputs = Inputs(spark, sample_data / "sf0.01")
    right = inputs.text("right_records")
    with default_settings(spark, {MAX_BROADCAST_BYTES.key: "-1"}):
        on_time, late = map(decode, split_late_records(inputs.read("left_records")))
        candidates = prefilter_by_buckets(right, late)
    assert count_shuffles(plan_of(on_time)) == 0
    assert not re.search(r"Exchange\nInput.*value", plan_of(candidates))
    assert candidates.count() < right.count() / 5
    assert_rows_equal(
        interval_join(late, candidates), to_row_multiset(interval_join(late, right))
    )
