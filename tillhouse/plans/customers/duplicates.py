"""Customer deduplication and identity resolution, within and across batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    forall,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.parsing import is_blank
from tillhouse.functions.text import normalized
from tillhouse.operators.deliveries import latest, with_batch_span, within_batch_span
from tillhouse.operators.graph import find_connected_components, resolve_roots
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize

PERSON_KEY = ("customer_name", "city", "province")
PERSON_BATCH_KEY = (*PERSON_KEY, "batch_no")


def select_oldest_per_person(
    customers: DataFrame,
    extra_columns: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate each batch's valid customers by name and location, keeping the oldest person.

    Null birth dates sort last, and the lowest id breaks ties. The result has the survivor's id,
    birth date and `extra_columns`, plus the `aggregates` computed over its whole group.
    """
    oldest = F.min(
        struct(isnull("birth_date"), "birth_date", "customer_id", *extra_columns)
    )
    survivor_fields = (
        f"oldest.{name}" for name in ("customer_id", "birth_date", *extra_columns)
    )
    groups = customers.groupBy(*PERSON_BATCH_KEY).agg(
        oldest.alias("oldest"), *aggregates
    )
    return groups.select("*", *survivor_fields).drop("oldest")


def build_survivor_map(
    customers: DataFrame, survivors: DataFrame, *extra_columns: str
) -> DataFrame:
    """Map each valid customer to its survivor's id (`id_sobreviviente`) and `extra_columns`."""
    survivor_lookup = survivors.selectExpr(
        *PERSON_BATCH_KEY, "customer_id AS id_sobreviviente", *extra_columns
    )
    members = lookup(
        customers, survivor_lookup, PERSON_BATCH_KEY, how="inner", nulls_match=True
    )
    return members.select("batch_no", "customer_id", "id_sobreviviente", *extra_columns)


def get_merged_customers(survivor_map: DataFrame) -> DataFrame:
    """Filter a survivor map to the customers that were merged into another id."""
    return survivor_map.filter("id_sobreviviente <> customer_id")


def remap_to_survivors(df: DataFrame, survivor_map: DataFrame) -> DataFrame:
    """Replace `customer_id` with its survivor's id from the same batch, if there is one."""
    return (
        lookup(df, get_merged_customers(survivor_map), ["customer_id", "batch_no"])
        .withColumn("customer_id", coalesce("id_sobreviviente", "customer_id"))
        .drop("id_sobreviviente")
    )


def resolve_final_survivors(survivor_map: DataFrame) -> DataFrame:
    """Return each customer's latest direct survivor and the root of its merge chain."""
    latest_map = materialize(latest(survivor_map, "customer_id"))
    edges = get_merged_customers(latest_map).selectExpr(
        "customer_id AS node", "id_sobreviviente AS target"
    )
    roots = resolve_roots(edges).withColumnRenamed("node", "customer_id")
    return latest_map.join(roots, "customer_id", "left").select(
        "customer_id",
        "batch_no",
        col("id_sobreviviente").alias("direct_id"),
        coalesce("target", "customer_id").alias("final_id"),
        zeroifnull("hops").cast("int").alias("hops"),
    )


def build_cumulative_survivor_maps(
    survivor_map: DataFrame, batch_numbers: Sequence[int]
) -> DataFrame:
    """Build a survivor map as of each given batch, transitively resolving all merges up to it."""
    active_merges = (
        get_merged_customers(with_batch_span(survivor_map, "customer_id"))
        .withColumn("batch_no", explode(lit(list(batch_numbers)).cast("array<bigint>")))
        .filter(within_batch_span())
    )
    edges = active_merges.selectExpr(
        "struct(batch_no, customer_id AS id) AS node",
        "struct(batch_no, id_sobreviviente AS id) AS target",
    )
    return resolve_roots(materialize(edges)).selectExpr(
        "node.batch_no", "node.id AS customer_id", "target.id AS id_sobreviviente"
    )


def find_identity_groups(customers: DataFrame) -> DataFrame:
    """Group ids linked directly or transitively by code or by normalized name and location.

    Ids that share a match key are linked to the lowest id rather than pairwise, so the edge count
    stays linear in the row count regardless of group size.
    """
    person = col("person")
    code_key = when(~is_blank("customer_code"), array("customer_code"))
    person_key = when(forall(person, lambda part: part != ""), person)
    match_keys = materialize(
        customers.withColumn("person", array(*map(normalized, PERSON_KEY)))
        .select("customer_id", explode(array(code_key, person_key)).alias("mark"))
        .distinct()
    )
    shared_keys = (
        match_keys.filter("mark IS NOT NULL")
        .groupBy("mark")
        .agg(F.min("customer_id").alias("lowest_id"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = lookup(match_keys, shared_keys, "mark", how="inner").select(
        "lowest_id", "customer_id"
    )
    components = find_connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "customer_id"
    )

    members = (
        match_keys.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
    )
    return lookup(members, components.groupBy("group_id").count(), "group_id").select(
        "customer_id", "group_id", (zeroifnull("count") + 1).alias("group_size")
    )
