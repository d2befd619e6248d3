from pyspark.sql.functions import col, explode, lit, sequence

from tests.support.results import final_plan
from tillhouse.llm import buckets
from tillhouse.storage.scratch import materialize


def make_sliced_entries(spark):
    entries_df = spark.range(6).withColumn("key", explode(sequence(lit(1), lit(30))))
    return buckets.assign_slices(
        entries_df, entries_df.groupBy("key").count(), "id", slice_rows=2
    )


def test_assign_slices_does_not_broadcast_small_input(spark):
    sliced_df = make_sliced_entries(spark)
    assert [row.slices for row in sliced_df.collect()] == [3] * 180
    assert "Broadcast" not in final_plan(sliced_df)


def test_slice_pairing_uses_sort_merge_join(spark):
    slices_df = materialize(buckets.gather(make_sliced_entries(spark), col("id")))
    joined_df = buckets.meet(slices_df, slices_df, lit(0))
    assert (
        sum(len(row.visitors) * len(row.hosts) for row in joined_df.collect())
        == 30 * 6 * 6
    )
    assert "SortMergeJoin" in final_plan(joined_df)
