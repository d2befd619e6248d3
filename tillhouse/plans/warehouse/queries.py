"""Queries that load a warehouse from staging and read the result back from storage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    row_number,
    when,
    zeroifnull,
)

from tillhouse.frames import literal_frame
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.measures import total
from tillhouse.operators.deliveries import history_window
from tillhouse.operators.joins import lookup, union_all, join_batch_attributes
from tillhouse.plans.cleaning.quarantine import CONSTRAINT_REJECTS_TABLE
from tillhouse.plans.dimensions.labels import EMPLOYEE, PAYMENT_METHOD, PROMOTION
from tillhouse.plans.dimensions.model import DIMENSIONS, UNKNOWN_KEY
from tillhouse.plans.facts.rows import MEASURES
from tillhouse.plans.options import LoadOptions
from tillhouse.plans.warehouse import (
    audit,
    incremental,
    initial,
    integrity,
    schema,
    star,
)
from tillhouse.plans.warehouse.backlog import load_backlog
from tillhouse.plans.warehouse.repair import repair_unknown_members
from tillhouse.sources.staging import INITIAL_BATCH, LANDING_FILES, Staging
from tillhouse.storage.tables import TableReader, TableStore

ONE_DAY = timedelta(days=1)


def _load_warehouse(staging: Staging, options: LoadOptions | None = None) -> TableStore:
    store = TableStore.temporary(staging.spark)
    schema.create_warehouse(store)
    incremental.catch_up(store, staging, options)
    return store


def _snapshot_after_each_run(
    store: TableStore, staging: Staging, options: LoadOptions | None = None
) -> dict[int, TableReader]:
    snapshots = {}
    for batch_no, _ in staging.batches:
        incremental.catch_up(store, staging.between(batch_no, batch_no), options)
        snapshots[batch_no] = store.as_of(store.revision)
    return snapshots


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the initial batch and return the fact table with business keys."""
    store = TableStore.temporary(spark)
    initial.initial_load(store, Staging.from_folder(spark, data_dir))
    business_keys = [dimension.business_key for dimension in DIMENSIONS]
    return star.sales(store).select(
        "order_detail_id",
        "nro_ticket",
        "sk_tiempo",
        *business_keys,
        *MEASURES,
        "row_hash",
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial batch, merge in all later batches and return the fact table."""
    return star.sales_by_version(_load_warehouse(Staging.from_folder(spark, data_dir)))


def run_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incremental run log: status, rows processed and message per batch."""
    store = _load_warehouse(Staging.from_folder(spark, data_dir))
    return audit.read_incremental_runs(store).drop(
        *audit.ACTION_COUNTS, *audit.TICKET_COUNTS
    )


def warehouse_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and check its not-null, length, key and range constraints."""
    return integrity.check_constraints(
        _load_warehouse(Staging.from_folder(spark, data_dir))
    )


def warehouse_invariant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and check version history continuity, row hashes and log consistency."""
    return integrity.check_invariants(
        _load_warehouse(Staging.from_folder(spark, data_dir))
    )


def warehouse_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals after each batch: dimension versions, rows, tickets and net amount."""
    return star.compute_cumulative_totals(
        _load_warehouse(Staging.from_folder(spark, data_dir))
    )


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-create the schema of a loaded warehouse, and count each table's rows before and after."""
    store = _load_warehouse(Staging.from_folder(spark, data_dir))
    table_names = (*schema.STAR_TABLES, *schema.LOG_TABLES)

    def read_tagged_rows(name: str, phase: str) -> DataFrame:
        df = (
            audit.read_incremental_runs(store)
            if name == audit.RUN_LOG_TABLE
            else store.read(name)
        )
        return df.select(lit(name).alias("table_name"), lit(True).alias(phase))

    before_dfs = [read_tagged_rows(name, "before") for name in table_names]
    schema.create_warehouse(store)
    after_dfs = [read_tagged_rows(name, "after") for name in table_names]
    return (
        union_all(
            [
                literal_frame(spark, zip(table_names), "table_name string"),
                *before_dfs,
                *after_dfs,
            ]
        )
        .groupBy("table_name")
        .agg(count("before").alias("rows_before"), count("after").alias("rows_after"))
    )


def _interrupt(_store: TableStore) -> None:
    raise InterruptedError("stopped by the recovery drill")


def incremental_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the last run between the dimension and fact loads, then retry it to test recovery.

    Return each logged attempt, with control totals for the successful ones. The totals must match
    those of an uninterrupted load.
    """
    staging = Staging.from_folder(spark, data_dir)
    previous_batch_no = max(staging.batches[-1].batch_no - 1, INITIAL_BATCH)
    store = TableStore.temporary(spark)
    snapshots = _snapshot_after_each_run(
        store, staging.between(INITIAL_BATCH, previous_batch_no)
    )
    try:
        incremental.incremental_load(store, staging, before_sales=_interrupt)
    except InterruptedError:
        store = TableStore(spark, store.folder.location)
        incremental.incremental_load(store, staging)
        snapshots[staging.batches[-1].batch_no] = store

    dimension_rows = sum(col(f"{dimension.name}_versions") for dimension in DIMENSIONS)
    totals = star.compute_snapshot_totals(snapshots).withColumn(
        "dimension_rows", dimension_rows
    )
    succeeded = col("estado") == audit.SUCCESS
    metric_columns = ("dimension_rows", "fact_rows", "net_total", "changelog_rows")
    return join_batch_attributes(audit.read_incremental_runs(store), totals).select(
        "batch_no",
        row_number().over(history_window("batch_no", by="id_log")).alias("attempt"),
        "estado",
        "filas_procesadas",
        *(when(succeeded, col(name)).alias(name) for name in metric_columns),
    )


def load_with_cleaning_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with units and merges carried forward and gender from first names."""
    options = LoadOptions(
        full_catalog_units=True, carry_merges=True, gender_by_first_name=True
    )
    store = _load_warehouse(Staging.from_folder(spark, data_dir), options)
    return star.sales_by_version(store, "genero")


def constraint_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with constraints enforced and count input, rejected and stored rows per run and table.

    Also report the sales that reference an unknown member after each run, as rejects add to those.
    """
    staging = Staging.from_folder(spark, data_dir)
    store = TableStore.temporary(spark)
    snapshots = _snapshot_after_each_run(
        store, staging, LoadOptions(enforce_constraints=True)
    )
    unknown_filters = {d.table: col(d.surrogate_key) == UNKNOWN_KEY for d in DIMENSIONS}
    unknown_filters[schema.FACT] = greatest(*unknown_filters.values())
    affected_tables = array_compact(
        array(*(when(cond, table) for table, cond in unknown_filters.items()))
    )

    def tag_rows(df: DataFrame, table: str, metric: str) -> DataFrame:
        return df.select(lit(table).alias("table_name"), lit(1).alias(metric))

    def build_batch_metrics(batch_no: int) -> DataFrame:
        read = snapshots[batch_no].read
        unresolved = read(schema.FACT).filter(unknown_filters[schema.FACT])
        unknown_refs = unresolved.select(
            explode(affected_tables).alias("table_name"), "monto_neto"
        )
        metric_dfs = [
            *(
                tag_rows(read(d.entity.clean_table), d.table, "rows_offered")
                for d in DIMENSIONS
            ),
            *(tag_rows(read(table), table, "rows_stored") for table in unknown_filters),
            unknown_refs.withColumn("unknown_rows", lit(1)),
        ]
        return union_all(metric_dfs).withColumn("batch_no", lit(batch_no))

    accepted_sales = store.read(audit.RUN_LOG_TABLE).select(
        "batch_no",
        lit(schema.FACT).alias("table_name"),
        sum(map(col, audit.ACTION_COUNTS)).alias("rows_offered"),
    )
    rejects = store.read(CONSTRAINT_REJECTS_TABLE).select(
        "batch_no",
        "table_name",
        lit(1).alias("rows_refused"),
        when(col("table_name") == schema.FACT, 1).alias("rows_offered"),
    )
    count_columns = ("rows_offered", "rows_refused", "rows_stored", "unknown_rows")
    return (
        union_all([accepted_sales, rejects, *map(build_batch_metrics, snapshots)])
        .groupBy("batch_no", "table_name")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            total("monto_neto").alias("unknown_net"),
        )
    )


def extended_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven dimensions and return sales with employee, payment method and promotion."""
    store = _load_warehouse(
        Staging.from_folder(spark, data_dir), LoadOptions(extended_star=True)
    )
    extra_attributes = {
        EMPLOYEE: ["role"],
        PAYMENT_METHOD: [],
        PROMOTION: ["discount_pct"],
    }
    sales = store.read(schema.FACT)
    output_columns = [
        "order_detail_id",
        "inserted_batch",
        "nro_ticket",
        "sk_tiempo",
        "monto_neto",
    ]
    for (table, key, entity, label), attributes in extra_attributes.items():
        sales = lookup(
            sales, store.read(table).select(key, entity.id, label, *attributes), key
        )
        output_columns += [entity.id, label, *attributes]
    return sales.select(output_columns).withColumnRenamed(
        "discount_pct", "promotion_pct"
    )


def landing_backlog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all incremental landing files a day after the last batch; return upserted fact rows."""
    staging = Staging.from_folder(spark, data_dir)
    store = _load_warehouse(staging)
    run_ts = staging.batches[-1].run_ts + ONE_DAY
    files = staging.table(LANDING_FILES)
    load_backlog(store, files, run_ts, name_dictionary=staging.name_dictionary)
    return star.sales_by_version(store).filter(
        col("last_updated") == timestamp_ntz_literal(run_ts)
    )


def late_dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair unknown-member references and return every fact row with its repair outcome."""
    staging = Staging.from_folder(spark, data_dir)
    store = _load_warehouse(staging)
    run_ts = staging.batches[-1].run_ts + ONE_DAY
    repair_unknown_members(store, run_ts)
    conflicts = store.read(schema.REPAIR_CONFLICTS).selectExpr(
        "sk_venta", "'CONFLICT' AS outcome"
    )
    is_repaired = col("last_updated") == timestamp_ntz_literal(run_ts)
    default_outcome = when(is_repaired, "REPAIRED").otherwise("UNCHANGED")
    sales = star.sales_by_version(store, "sk_venta").join(conflicts, "sk_venta", "left")
    return sales.withColumn("outcome", coalesce("outcome", default_outcome)).drop(
        "sk_venta"
    )
