from decimal import Decimal
from random import Random

from pyspark.sql.functions import col, lit, pmod, rand, spark_partition_id

from tests.support.results import rows
from tillhouse.frames import literal_frame
from tillhouse.operators import numbering
from tillhouse.operators.numbering import assign_keys, id_block, rank_descending


def with_surrogate_keys(df, after=0):
    return assign_keys(df, "sk", spread_by=id_block("id"), order_by=["id"], after=after)


def make_lines(spark, num_rows=30_000):
    return spark.range(num_rows).selectExpr(
        "id * 37 - 5000 AS id", "id % 3 AS batch_no"
    )


def test_keys_are_contiguous_and_ordered_by_batch(spark):
    actual = rows(with_surrogate_keys(make_lines(spark), after=100), "sk", "batch_no")
    assert [sk for sk, _ in actual] == list(range(101, 30_101))
    assert [batch_no for _, batch_no in actual] == sorted(
        batch_no for _, batch_no in actual
    )


def test_keys_are_independent_of_partitioning_and_later_batches(spark, configure):
    expected = rows(with_surrogate_keys(make_lines(spark).where("batch_no < 2")))
    configure({"spark.sql.shuffle.partitions": "37"})
    result_df = with_surrogate_keys(make_lines(spark).orderBy(rand(1))).where(
        "batch_no < 2"
    )
    assert rows(result_df) == expected


def test_key_assignment_distributes_single_batch_across_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    keyed_df = with_surrogate_keys(make_lines(spark).withColumn("batch_no", lit(0)))
    partition_ids = keyed_df.withColumn("task", spark_partition_id()).toPandas()["task"]
    assert partition_ids.value_counts().max() < 30_000 / 5


def test_assign_keys_handles_empty_input(spark):
    assert rows(with_surrogate_keys(make_lines(spark, 0))) == []


def test_rank_descending_matches_brute_force(spark):
    rng = Random(3)
    cents = [
        0,
        1,
        -1,
        100,
        101,
        102,
        -250,
        10**30,
        10**30 + 1,
        *rng.sample(range(10**6), 200),
    ]
    amounts = [Decimal(f"{number}e-2") for number in rng.choices(cents, k=900)]
    sales = [(rng.choice(["a", None]), amount) for amount in amounts]
    sales_df = literal_frame(spark, sales, "region string, net decimal(38,2)")
    ranked = rows(rank_descending(sales_df, ["region"], "net", "place"))
    assert len(ranked) == len(sales)
    for region, net, rank in ranked:
        assert rank == 1 + sum(
            sale_region == region and amount > net for sale_region, amount in sales
        )


def test_gather_by_splits_large_groups_without_changing_keys(
    spark, configure, monkeypatch
):
    def collect_ids_and_partition_counts():
        options = {"spread_by": "id", "order_by": ["id"], "gather_by": col("part")}
        result = assign_keys(df, "sk", **options).withColumn(
            "task", spark_partition_id()
        )
        result = result.toPandas().sort_values("sk")
        assert result["sk"].tolist() == list(range(1, 3001))
        return (
            result["id"].tolist(),
            result.groupby(["part", "batch_no"])["task"].nunique(),
        )

    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    df = make_lines(spark, 3000).withColumn("part", pmod("id", lit(2)))
    ids, partition_counts = collect_ids_and_partition_counts()
    monkeypatch.setattr(numbering, "ROWS_PER_BUCKET", 20)
    split_ids, split_partition_counts = collect_ids_and_partition_counts()
    assert ids == split_ids
    assert partition_counts.max() == 1 and split_partition_counts.min() > 5
