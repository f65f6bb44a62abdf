import random

import pytest
from pyspark.sql import functions as F

from labelflow.operators import skew
from tests.support import to_multiset, collect_column

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def sides(monkeypatch):
    """Return join inputs with hot keys on the left, right and both sides, plus unmatched and null keys."""
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 1)
    left_keys = [1] * 60 + [2] * 2 + [3] * 50 + [4] * 60 + [None] * 50 + [6, 7]
    right_keys = [1] + [2] * 60 + [3] * 70 + [5] * 60 + [None] * 50 + [7, 8]
    return [
        [(key, i % 3) for i, key in enumerate(keys)] for keys in (left_keys, right_keys)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(table, sides, how, match_nulls):
    left = table("key int, a int", sides[0])
    right = table("key int, b int", sides[1])
    join_condition = (
        left.key.eqNullSafe(right.key) if match_nulls else left.key == right.key
    )
    expected_df = left.join(right, join_condition, how).select(
        F.coalesce(left.key, right.key), "a", "b"
    )
    assert to_multiset(
        skew.salted_join(left, right, "key", how, match_nulls=match_nulls)
    ) == to_multiset(expected_df)


def test_only_hot_keys_are_salted(table, sides):
    hot_keys_df = skew.find_hot_keys(
        *(table("key int, a int", rows) for rows in sides), "key"
    )
    assert set(collect_column(hot_keys_df, "_key")) == {1, 2, 3, 4, 5, None}


def test_hot_keys_are_detected_by_join_output_size(spark):
    df = spark.range(20_000).selectExpr("if(id < 400, 0, id) AS key")
    ((key, n_left_salts, n_right_salts),) = skew.find_hot_keys(df, df, "key").collect()
    assert key == 0 and min(n_left_salts, n_right_salts) > 3


def test_conflicting_column_names_get_suffixes(table):
    left = table("id int, note string", [(1, "a")])
    right = table("id int, note string", [(2, "b")])
    joined_df = skew.salted_join(left, right, "id", "full", indicator="sides")
    assert joined_df.columns == ["id", "note_x", "note_y", "sides"]
    assert to_multiset(joined_df) == to_multiset(
        [(1, "a", None, "left"), (2, None, "b", "right")]
    )


@pytest.mark.parametrize("hot_key, payload", [("0", "id"), ("0", "0"), ("NULL", "id")])
def test_hot_key_is_distributed_across_partitions(spark, settings, hot_key, payload):
    settings(NO_COALESCE_OR_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "32"})
    df = spark.range(0, 60_000, 1, 32)
    left = df.selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", f"{payload} AS payload"
    )
    joined_df = skew.salted_join(left, spark.range(100).toDF("key"), "key", "full")
    partition_sizes = collect_column(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


@pytest.mark.parametrize(
    "join, how", [(skew.attach, "left"), (skew.having_keys, "left_semi")]
)
@pytest.mark.parametrize("limit", [1, 10])
def test_join_results_match_above_and_below_broadcast_limit(
    table, sides, monkeypatch, join, how, limit
):
    df = table("key int, a int", sides[0])
    lookup_df = table("key int, b int", [(1, 10), (1, 11), (9, 90)])
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    assert to_multiset(join(df, lookup_df, "key")) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_top_per_group_matches_sorting_each_group(table):
    values = random.Random(1).sample(range(1000), 300)
    rows = [("big", value) for value in values] + [("small", 5)]
    top_df = skew.top_per_group(
        table("kind string, value int", rows), ["kind"], [F.desc("value")], 7
    )
    assert to_multiset(top_df) == to_multiset(
        [("big", value) for value in sorted(values)[-7:]] + [("small", 5)]
    )


def test_semi_join_filters_unmatched_rows_before_shuffle(spark, monkeypatch):
    row_counts, original_join = [], skew.salted_join
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(
        skew,
        "salted_join",
        lambda *args: row_counts.append(args[0].count()) or original_join(*args),
    )
    matched_df = skew.having_keys(
        spark.range(50_000),
        spark.range(0, 50_000, 50).selectExpr("int(id) AS id"),
        "id",
    )
    assert sorted(collect_column(matched_df, "id")) == list(range(0, 50_000, 50))
    assert row_counts[0] < 3000


def test_semi_join_filters_unmatched_keys_before_shuffle(spark, monkeypatch):
    key_counts, original_join = [], skew.salted_join
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(
        skew,
        "salted_join",
        lambda *args: key_counts.append(args[1].count()) or original_join(*args),
    )
    matched_df = skew.having_keys(spark.range(-100, 1000), spark.range(50_000), "id")
    assert sorted(collect_column(matched_df, "id")) == list(range(1000))
    assert key_counts[0] < 1100
