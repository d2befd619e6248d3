"""Queries on incoming sales: dimension lookups and change data capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tillhouse.concurrency import side_by_side
from tillhouse.functions.measures import safe_divide, total
from tillhouse.operators.deliveries import within_batch_span
from tillhouse.operators.joins import lookup, union_all, join_batch_attributes
from tillhouse.operators.numbering import assign_keys, id_block, running_total
from tillhouse.operators.versioning import is_effective_on
from tillhouse.plans.cleaning.quarantine import CLEAN_REJECTS_TABLE
from tillhouse.plans.dimensions import dictionaries
from tillhouse.plans.dimensions.model import DIMENSIONS, Dimension
from tillhouse.plans.facts import absence, changelog, changes, line_ledger, replay
from tillhouse.plans.facts.deliveries import get_valid_lines, get_valid_tickets
from tillhouse.plans.facts.rows import MEASURES, FactStats, with_measures, with_row_hash
from tillhouse.sources.entities import ORDER_DETAILS
from tillhouse.sources.staging import INITIAL_BATCH, Staging
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import TableStore


def line_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid line's gross amount and change-detection hash, using the source quantity."""
    lines = with_measures(Staging.from_folder(spark, data_dir).valid(ORDER_DETAILS))
    return with_row_hash(lines).select(
        "batch_no", "order_detail_id", "monto_bruto", "row_hash"
    )


def fact_delta_as_was(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build incremental fact rows with customer, product and store versions as of the order date."""
    staging = Staging.from_folder(spark, data_dir)
    return with_row_hash(
        replay.build_incoming_sales(
            staging.later(), replay.materialize_master_data(staging)
        )
    ).select(
        "batch_no",
        "order_detail_id",
        "nro_ticket",
        "sk_tiempo",
        *replay.VERSION_KEY,
        *MEASURES,
        "row_hash",
    )


def cdc_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CDC action for each incoming fact row and quarantine ambiguous lines."""
    staging = Staging.from_folder(spark, data_dir)
    classified = replay.classify_incremental_batches(staging)
    TableStore.temporary(spark).write(
        CLEAN_REJECTS_TABLE, changes.build_ambiguous_line_rejects(staging, classified)
    )
    return classified.withColumnRenamed("row_hash", "hash_nuevo").select(
        "batch_no",
        "order_detail_id",
        "nro_ticket",
        "action",
        "hash_anterior",
        "hash_nuevo",
    )


def cdc_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the change log of all incremental batches, including absent-ticket entries."""
    staging = Staging.from_folder(spark, data_dir)
    sales = replay.materialize_all_sales(staging)
    with side_by_side(spark) as submit:
        classified_future = submit(changes.classify, sales, replay.VERSION_KEY)
        stats = FactStats.of(sales)
        incremental_batches = [
            batch_no for batch_no in stats.batches if batch_no > INITIAL_BATCH
        ]
        absent_tickets = absence.find_lowest_absent(
            sales, incremental_batches, stats.tickets
        )
    entries = changelog.entries(classified_future.result(), absent_tickets)
    with TableStore.temporary(spark).update() as transaction:
        transaction.create(changelog.CHANGELOG_TABLE, changelog.SCHEMA)
        stored = changelog.append(transaction, entries, staging.run_ts, "cdc_changelog")
    return stored.drop("id_cambio", "net_change", "ejecucion_etl")


def cdc_absent_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and re-sent tickets in each incremental batch, and stored ones absent from it."""
    staging = Staging.from_folder(spark, data_dir)
    valid_tickets = get_valid_tickets(staging).withColumnRenamed(
        "order_id", "nro_ticket"
    )
    ticket_batches = materialize(absence.collect_ticket_batches(valid_tickets))
    events = [
        staging.batch_numbers,
        ticket_batches.select(
            posexplode("delivered_in").alias("times_before", "batch_no")
        ),
        absence.select_lowest_absent(
            ticket_batches, [batch.batch_no for batch in staging.batches]
        ),
    ]
    # A batch with no tickets reports none as absent.
    has_tickets = count("times_before") > 0
    prior_batch_count = col("times_before")
    counts = (
        union_all(events)
        .groupBy("batch_no")
        .agg(
            has_tickets.alias("delivers"),
            count_if(prior_batch_count == 0).alias("new_tickets"),
            count_if(prior_batch_count > 0).alias("resent_tickets"),
            when(has_tickets, count("nro_ticket").cast("int")).alias("logged_tickets"),
            when(has_tickets, F.min("nro_ticket")).alias("first_absent"),
            when(has_tickets, F.max("nro_ticket")).alias("last_logged"),
        )
    )
    stored_count = running_total("new_tickets") - col("new_tickets")
    report = counts.select(
        "batch_no",
        stored_count.alias("warehouse_tickets"),
        "new_tickets",
        "resent_tickets",
        when(col("delivers"), stored_count - col("resent_tickets")).alias(
            "absent_tickets"
        ),
        "logged_tickets",
        "first_absent",
        "last_logged",
    )
    incremental_report = report.filter(col("batch_no") > INITIAL_BATCH)
    return incremental_report.fillna(0, ["absent_tickets", "logged_tickets"])


def cdc_upsert_by_line_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial batch, upsert all incremental batches and return the stored line ledger."""
    staging = Staging.from_folder(spark, data_dir)
    store = TableStore.temporary(spark)
    line_ledger.upsert_lines(store, staging.initial())
    line_ledger.upsert_lines(store, staging)
    return store.read(line_ledger.LINE_LEDGER_TABLE)


def fact_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line a gapless surrogate key in its first batch, and add that batch's key range."""
    lines = get_valid_lines(Staging.from_folder(spark, data_dir))
    first_batch = F.min("batch_no").alias("batch_no")
    first_seen_lines = materialize(lines.groupBy("order_detail_id").agg(first_batch))
    batch_counts = first_seen_lines.groupBy("batch_no").count()
    last_key = running_total("count")
    key_ranges = batch_counts.select(
        "batch_no",
        (last_key - col("count") + 1).alias("first_sk"),
        last_key.alias("last_sk"),
    )
    keyed_lines = assign_keys(
        first_seen_lines,
        "sk_venta",
        spread_by=id_block("order_detail_id"),
        order_by=["order_detail_id"],
    )
    return join_batch_attributes(keyed_lines, key_ranges).select(
        "order_detail_id", "batch_no", "sk_venta", "first_sk", "last_sk"
    )


def _unknown_members(
    sales: DataFrame, *passthrough_cols: str, with_every_sale: bool = False
) -> DataFrame:
    """Return one row per sale and `dimension` that maps to the unknown member, with its `source_id`.

    `with_every_sale` adds a row with a null dimension for each sale, so that all sales can be
    counted in the same pass.
    """

    def build_member_struct(
        dimension_name: str | None, source_id: Column, include: Column
    ) -> Column:
        dimension_col = lit(dimension_name).alias("dimension")
        return struct(
            dimension_col, source_id.alias("source_id"), include.alias("listed")
        )

    member_structs = [
        build_member_struct(d.name, col(d.entity.id), col(d.version_column) == 0)
        for d in DIMENSIONS
    ]
    if with_every_sale:
        member_structs.append(build_member_struct(None, lit(None), lit(True)))
    return sales.select(*passthrough_cols, inline(array(*member_structs))).filter(
        "listed"
    )


def unknown_member_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and net amount of incoming sales mapped to an unknown member, by cause."""
    staging = Staging.from_folder(spark, data_dir)
    master_data = replay.materialize_master_data(staging)

    def get_known_keys(dimension: Dimension) -> DataFrame:
        key_history = dictionaries.build_key_history(
            dictionaries.build_entries(dimension, master_data.clean[dimension])
        )
        return key_history.dropna(subset="business_key").withColumn(
            "dimension", lit(dimension.name)
        )

    sales = replay.build_incoming_sales(staging.later(), master_data)
    totals_by_id = (
        _unknown_members(sales, "batch_no", "monto_neto", with_every_sale=True)
        .groupBy("source_id", "dimension", "batch_no")
        .agg(count("*").alias("lines"), total("monto_neto").alias("net"))
    )
    cause = (
        when(isnull("source_id"), "NULL_ID")
        .when(isnull("from_batch"), "NO_KEY")
        .otherwise("NO_VERSION")
    )
    known_keys = union_all(map(get_known_keys, DIMENSIONS))
    total_lines = F.sum(when(isnull("dimension"), col("line_count")))
    return (
        lookup(
            totals_by_id,
            known_keys,
            ["source_id", "dimension"],
            where=within_batch_span(),
        )
        .groupBy("batch_no", "dimension", cause.alias("cause"))
        .agg(
            F.sum("lines").alias("line_count"),
            count("source_id").alias("source_ids"),
            total("net").alias("net_total"),
        )
        .withColumn(
            "share",
            safe_divide("line_count", total_lines.over(Window.partitionBy("batch_no"))),
        )
        .filter("dimension IS NOT NULL")
    )


def late_dimension_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales mapped to an unknown member that late-arriving dimension rows can now resolve."""
    staging = Staging.from_folder(spark, data_dir)
    master_data = replay.materialize_master_data(staging)
    final_versions = union_all(
        versions_by_id.filter("until_batch IS NULL").select(
            lit(dimension.name).alias("dimension"),
            col(dimension.entity.id).alias("source_id"),
            col(dimension.business_key).cast("string").alias("business_key"),
            "version",
            "fecha_inicio",
            "fecha_fin",
        )
        for dimension, versions_by_id in master_data.by_id.items()
    )
    sales = replay.build_incoming_sales(staging.later(), master_data)
    unresolved = _unknown_members(sales, "batch_no", "order_detail_id", "order_date")
    is_effective = is_effective_on("order_date")
    return lookup(
        unresolved,
        final_versions,
        ["source_id", "dimension"],
        where=is_effective,
        how="inner",
    ).select("batch_no", "order_detail_id", "dimension", "business_key", "version")
