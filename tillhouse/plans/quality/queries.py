"""Data quality queries that profile the staged batches and reconcile their tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
)

from tillhouse.concurrency import parallel_map
from tillhouse.functions.measures import total
from tillhouse.functions.parsing import is_blank
from tillhouse.operators.deliveries import once
from tillhouse.operators.joins import union_all
from tillhouse.operators.numbering import id_block
from tillhouse.sources.entities import (
    BATCHED_ENTITIES,
    CUSTOMERS,
    EMPLOYEES,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    STORES,
    Entity,
)
from tillhouse.sources.staging import Staging

# The numeric and date columns that the warehouse depends on.
PROFILED_COLUMNS = {
    PRODUCTS: ("unit_cost", "list_price"),
    STORES: ("surface_m2", "opening_date"),
    CUSTOMERS: ("birth_date", "registration_date"),
    ORDERS: ("order_date", "net_amount"),
    ORDER_DETAILS: (
        "quantity",
        "unit_price",
        "discount_pct",
        "discount_amount",
        "net_amount",
    ),
}

BUSINESS_KEYS = {CUSTOMERS: "customer_code", PRODUCTS: "sku", ORDERS: "order_number"}

# Each foreign key has the same name as the id column of the entity it references.
FOREIGN_KEY_COLUMNS = {
    PRODUCTS: ("category_id",),
    EMPLOYEES: ("store_id",),
    ORDERS: (
        "store_id",
        "customer_id",
        "employee_id",
        "payment_method_id",
        "promotion_id",
    ),
    ORDER_DETAILS: ("order_id", "product_id"),
}

HEADER_TOLERANCE = Decimal("0.01")

IDS_PER_TASK = 1 << 19


def batch_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's entities and row counts, and whether it has sales to load."""
    staging = Staging.from_folder(spark, data_dir)
    sales_entities = (ORDERS, ORDER_DETAILS)

    def tag_entity_rows(entity: Entity) -> DataFrame:
        if entity in sales_entities:
            tagged_df = staging.checked(entity).select(
                "batch_no", lit(entity.name), "valid"
            )
        else:
            tagged_df = staging.raw(entity).select(
                "batch_no", lit(entity.name), lit(False)
            )
        return tagged_df.toDF("batch_no", "entity", "valid_sale")

    entity_names = lit([entity.name for entity in BATCHED_ENTITIES])
    expected_df = staging.batch_numbers.withColumn("entity", explode(entity_names))
    counts = (
        union_all([*map(tag_entity_rows, BATCHED_ENTITIES), expected_df])
        .groupBy("batch_no", "entity")
        .agg(
            count("valid_sale").alias("row_count"),
            F.max("valid_sale").alias("any_valid"),
        )
    )
    is_present = col("row_count") > 0
    batch_window = Window.partitionBy("batch_no")
    return counts.withColumns(
        {
            "present": is_present,
            "batch_entities": count_if(is_present).over(batch_window).cast("int"),
            "batch_rows": F.sum("row_count").over(batch_window),
            "has_sales": count_if("any_valid").over(batch_window)
            == len(sales_entities),
        }
    ).drop("any_valid")


def coercion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, malformed and parseable values per batch and numeric or date column."""
    staging = Staging.from_folder(spark, data_dir)

    def build_column_stats(name: str) -> Column:
        min_max = (F.min(name).cast("string"), F.max(name).cast("string"))
        return struct(lit(name), count_if(f"no_{name}"), count(name), *min_max)

    def profile_entity(entity: Entity) -> DataFrame:
        columns = PROFILED_COLUMNS[entity]
        missing_flags = {
            f"no_{name}": isnull(name) & is_blank(f"sent.{name}") for name in columns
        }
        return (
            once(staging.checked(entity).withColumns(missing_flags), entity.id)
            .groupBy("batch_no", lit(entity.source_table).alias("table_name"))
            .agg(
                count("*").alias("row_count"),
                array(*map(build_column_stats, columns)).alias("figures"),
            )
        )

    stat_columns = (
        "column_name",
        "missing_count",
        "readable_count",
        "min_value",
        "max_value",
    )
    return (
        union_all(map(profile_entity, PROFILED_COLUMNS))
        .select("*", inline("figures").alias(*stat_columns))
        .selectExpr(
            "batch_no",
            "table_name",
            "column_name",
            "row_count",
            "missing_count",
            "row_count - missing_count - readable_count AS malformed_count",
            "readable_count",
            "min_value",
            "max_value",
        )
    )


def source_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys shared by multiple ids, and ids whose business key has changed."""
    staging = Staging.from_folder(spark, data_dir)

    def get_key_occurrences(entity: Entity) -> DataFrame:
        business_key = BUSINESS_KEYS[entity]
        keys_df = staging.raw(entity).select(
            lit(entity.name), entity.id, business_key, "batch_no"
        )
        return keys_df.toDF("entity", "id", "key", "batch_no").filter("key IS NOT NULL")

    id_key_pairs = (
        union_all(map(get_key_occurrences, BUSINESS_KEYS))
        .groupBy("entity", "id", "key")
        .agg(F.min("batch_no").alias("first"), F.max("batch_no").alias("last"))
    )
    check_columns = [
        col("key").alias("SHARED_KEY"),
        col("id").cast("string").alias("CHANGED_KEY"),
    ]
    return (
        id_key_pairs.unpivot(
            ["entity", "first", "last"], check_columns, "problem", "offender"
        )
        .groupBy("entity", "problem", "offender")
        .agg(
            count("*").alias("partners"),
            F.min("first").alias("first_batch"),
            F.max("last").alias("last_batch"),
        )
        .filter("partners > 1")
    )


def source_relation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per batch and foreign key whose parent id is null, late-arriving or dangling."""
    staging = Staging.from_folder(spark, data_dir)
    row_counts = dict(
        parallel_map(
            spark,
            BATCHED_ENTITIES,
            lambda entity: (entity, staging.raw(entity).count()),
        )
    )

    # Ids compress so well that tasks sized by bytes would each aggregate many millions of them.
    def get_num_partitions(row_count: int) -> int:
        return row_count // IDS_PER_TASK + 1

    def count_references(entity: Entity) -> DataFrame:
        """Pre-aggregate foreign key counts so that a skewed key yields one row per partition."""
        fk_columns = FOREIGN_KEY_COLUMNS[entity]
        num_partitions = get_num_partitions(row_counts[entity] * len(fk_columns))
        partition_id = pmod(xxhash64(id_block(entity.id)), lit(num_partitions)).cast(
            "int"
        )
        fk_entries = explode(map_from_arrays(lit(list(fk_columns)), array(*fk_columns)))
        partitioned_df = (
            staging.raw(entity)
            .withColumn("share", partition_id)
            .repartitionById(num_partitions, "share")
        )
        return (
            once(partitioned_df, entity.id, "share")
            .select("share", "batch_no", fk_entries.alias("id_column", "parent_id"))
            .groupBy("share", "batch_no", *join_keys)
            .count()
            .withColumn("relation", concat(lit(f"{entity.name}."), "id_column"))
        )

    join_keys = ["parent_id", "id_column"]
    parent_entities = [
        e
        for e in BATCHED_ENTITIES
        if any(e.id in fk_columns for fk_columns in FOREIGN_KEY_COLUMNS.values())
    ]
    id_count = sum(
        row_counts[e] * (len(FOREIGN_KEY_COLUMNS.get(e, ())) + (e in parent_entities))
        for e in BATCHED_ENTITIES
    )
    parents = (
        union_all(
            staging.raw(entity).unpivot("batch_no", entity.id, "id_column", "parent_id")
            for entity in parent_entities
        )
        .repartition(get_num_partitions(id_count), *join_keys)
        .groupBy(join_keys)
        .agg(F.min("batch_no").alias("known_from"))
    )
    children = (
        union_all(map(count_references, FOREIGN_KEY_COLUMNS))
        .repartition(get_num_partitions(id_count), *join_keys)
        .groupBy(*join_keys, "batch_no", "relation")
        .agg(F.sum("count").alias("count"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_dangling = isnotnull("parent_id") & isnull("known_from")
    return (
        children.join(parents.hint("merge"), join_keys, "left")
        .groupBy("batch_no", "relation")
        .agg(
            F.sum("count").alias("child_rows"),
            count_rows_where(isnull("parent_id")).alias("null_refs"),
            count_rows_where(col("known_from") > col("batch_no")).alias("early_refs"),
            count_rows_where(is_dangling).alias("dangling_refs"),
            count_if(is_dangling).alias("dangling_ids"),
        )
    )


def header_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets whose header and valid line totals in the same batch differ by over a cent."""
    staging = Staging.from_folder(spark, data_dir)
    is_valid = col("valid")
    net_amount = col("net_amount")
    line_totals = (
        once(staging.checked(ORDER_DETAILS), "order_detail_id")
        .groupBy("order_id", "batch_no")
        .agg(
            total(when(is_valid, net_amount)).alias("lines_net"),
            count_if(is_valid).alias("valid_lines"),
            count_if(~is_valid).alias("rejected_lines"),
        )
    )
    return (
        staging.valid(ORDERS)
        .join(line_totals, ["order_id", "batch_no"])
        .select(
            "batch_no",
            "order_id",
            net_amount.alias("header_net"),
            "lines_net",
            (net_amount - col("lines_net")).alias("difference"),
            "valid_lines",
            "rejected_lines",
        )
        .filter(F.abs("difference") > HEADER_TOLERANCE)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total all source lines and net amounts by outcome: duplicate, rejected, orphaned or accepted."""
    staging = Staging.from_folder(spark, data_dir)
    occurrence_counts = (
        staging.checked(ORDER_DETAILS)
        .groupBy("order_detail_id", "batch_no", "order_id", "valid", "net_amount")
        .count()
    )
    # The outcome of a valid first occurrence stays null until it is joined to its header.
    is_valid = col("valid")
    first_occurrence = (when(~is_valid, "REJECTED"), lit(1).cast("bigint"))
    duplicates = (lit("REPEAT"), col("count") - 1)
    ticket_totals = (
        occurrence_counts.select(
            "*", stack(lit(2), *first_occurrence, *duplicates).alias("fate", "size")
        )
        .filter("size > 0")
        .groupBy("order_id", "batch_no", "fate")
        .agg(
            F.sum("size").alias("size"),
            total(col("net_amount") * col("size")).alias("net"),
        )
    )
    headers = staging.checked(ORDERS).select("order_id", "batch_no", "valid").distinct()
    header_outcome = (
        when(is_valid, "ACCEPTED")
        .when(~is_valid, "HEADER_REJECTED")
        .otherwise("NO_HEADER")
    )
    return (
        ticket_totals.join(headers, ["order_id", "batch_no"], "left")
        .groupBy("batch_no", coalesce("fate", header_outcome).alias("fate"))
        .agg(
            F.sum("size").alias("line_count"),
            count("order_id").alias("tickets"),
            total("net").alias("net_total"),
        )
    )
