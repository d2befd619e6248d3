import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tests.support.results import final_plan, rows
from tillhouse.frames import literal_frame
from tillhouse.operators import joins
from tillhouse.operators.joins import lookup, split_join_candidates


def test_null_safe_join_is_opt_in(spark):
    sales_df = literal_frame(spark, [(None,), (0,), (1,), (2,)], "id bigint")
    names_df = literal_frame(
        spark, [(None, "none"), (1, "one")], "id bigint, name string"
    )
    assert rows(lookup(sales_df, names_df, "id")) == [
        (None, None),
        (0, None),
        (1, "one"),
        (2, None),
    ]
    matched_df = lookup(sales_df, names_df, "id", how="inner", nulls_match=True)
    assert rows(matched_df) == [(None, "none"), (1, "one")]


def test_lookup_keeps_left_row_when_join_condition_fails(spark):
    sales_df = literal_frame(spark, [(1, 5), (1, 50)], "id bigint, day int")
    periods_df = literal_frame(spark, [(1, 10)], "id bigint, since int")
    joined_df = lookup(sales_df, periods_df, "id", where=col("since") <= col("day"))
    assert rows(joined_df) == [(1, 5, None), (1, 50, 10)]


def test_skew_join_splits_hot_key_with_aggregated_lookup_table(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    sales_df = spark.range(60_000, numPartitions=12).select(
        skewed_key.alias("key"), xxhash64("id")
    )
    joined_df = lookup(sales_df, sales_df.groupBy("key").count(), "key")
    result_df = joined_df.withColumn("task", spark_partition_id())
    result_pdf = result_df.toPandas()
    assert "skew=true" in final_plan(result_df)
    assert len(result_pdf) == 60_000
    assert result_pdf["task"].value_counts().max() < 6_000


@pytest.mark.parametrize(("words", "most"), [(1, 400), (joins.SIEVE_WORDS, 12)])
def test_join_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    ids = [(None,), *zip(range(-500, 500))]
    keys_df = literal_frame(spark, ids[::100] * 2, "id int")
    candidates_df, unmatched_df = split_join_candidates(
        literal_frame(spark, ids, "id bigint"), keys_df, ["id"]
    )
    assert set(ids[::100]) <= set(rows(candidates_df))
    assert candidates_df.count() <= most
    assert rows(candidates_df.union(unmatched_df)) == ids
