"""Warehouse tables: four dimensions, the sales fact table, two logs and auxiliary tables."""

from __future__ import annotations

from tillhouse.plans.cleaning import quarantine
from tillhouse.plans.cleaning.job import CUMULATIVE_SURVIVORS_TABLE, KNOWN_UNITS_TABLE
from tillhouse.plans.dimensions import dictionaries, labels
from tillhouse.plans.dimensions.calendar import CALENDAR_TABLE, CALENDAR_SCHEMA
from tillhouse.plans.dimensions.model import DIMENSIONS, ID_MAPPED_DIMENSIONS
from tillhouse.plans.facts import changelog
from tillhouse.plans.facts.rows import FACT_BLOCKS
from tillhouse.plans.options import DEFAULT_OPTIONS, LoadOptions
from tillhouse.plans.warehouse import audit
from tillhouse.plans.warehouse.progress import LoadProgress
from tillhouse.sources.entities import ORDER_DETAILS, ORDERS, PRODUCTS, STORES
from tillhouse.storage.blocks import BlockPartitioning
from tillhouse.storage.tables import TableStore, Transaction

FACT = "fact_venta"
FACT_SCHEMA = (
    "sk_venta bigint, sk_tiempo int, sk_cliente bigint, sk_producto bigint, sk_sucursal bigint, "
    "nro_ticket bigint, order_detail_id bigint, inserted_batch bigint, "
    "cantidad_vendida decimal(12,2), precio_unitario decimal(12,2), monto_bruto decimal(20,2), "
    "descuento_aplicado decimal(12,2), monto_neto decimal(12,2), "
    "row_hash string, last_updated timestamp_ntz, "
    "unresolved_customer_id bigint, unresolved_product_id bigint, unresolved_store_id bigint"
)

STAR_TABLES = {
    CALENDAR_TABLE: CALENDAR_SCHEMA,
    **{dimension.table: dimension.schema for dimension in DIMENSIONS},
    FACT: FACT_SCHEMA,
}
LOG_TABLES = {
    changelog.CHANGELOG_TABLE: changelog.SCHEMA,
    audit.RUN_LOG_TABLE: audit.SCHEMA,
}
_TABLE_BLOCKS = {
    FACT: FACT_BLOCKS,
    **{d.table: BlockPartitioning(d.surrogate_key) for d in DIMENSIONS},
}

# Tables permanently modified by the first phase of an incremental run.
MASTER_TABLES = (
    *(dimension.table for dimension in (*DIMENSIONS, *labels.LABEL_DIMENSIONS)),
    *(dimension.dictionary for dimension in ID_MAPPED_DIMENSIONS),
    KNOWN_UNITS_TABLE,
    CUMULATIVE_SURVIVORS_TABLE,
)
# Entities whose raw source rows are retained when `keep_history` is enabled.
HISTORY_ENTITIES = (PRODUCTS, STORES, ORDERS, ORDER_DETAILS)
REPAIR_CONFLICTS = "repair_conflicts"


def reset_star_tables(
    update: Transaction, options: LoadOptions = DEFAULT_OPTIONS
) -> None:
    """Truncate the star schema tables and reset their surrogate keys, preserving both logs."""
    for name, schema in STAR_TABLES.items():
        update.create(name, schema, _TABLE_BLOCKS.get(name))
    update.leave_out(dimension.table for dimension in labels.LABEL_DIMENSIONS)
    if options.extended_star:
        key_fields = (
            f"{dimension.surrogate_key} bigint" for dimension in labels.LABEL_DIMENSIONS
        )
        update.create(FACT, ", ".join([FACT_SCHEMA, *key_fields]), _TABLE_BLOCKS[FACT])
        for dimension in labels.LABEL_DIMENSIONS:
            labels.create(update, dimension)
    options.save(update)
    for name, schema in LOG_TABLES.items():
        update.create(name, schema, keep_existing=True)
    LoadProgress().save(update)
    update.remember(
        changes_before_star=changelog.get_last_id(update.store),
        runs_before_star=audit.last_id(update.store),
    )


def reset_auxiliary_tables(update: Transaction, options: LoadOptions) -> None:
    """Reset the auxiliary tables populated by loads: ID mappings, quarantine and source history."""
    for dimension in ID_MAPPED_DIMENSIONS:
        update.create(
            dimension.dictionary, dictionaries.SCHEMA, BlockPartitioning("source_id")
        )
    update.create(quarantine.REJECT_HISTORY_TABLE, quarantine.REJECTS_SCHEMA)
    update.create(quarantine.CLEAN_REJECTS_TABLE, quarantine.CLEAN_REJECTS_SCHEMA)
    history_tables = {
        entity.source_table: entity.raw_schema for entity in HISTORY_ENTITIES
    }
    update.leave_out(
        [
            KNOWN_UNITS_TABLE,
            CUMULATIVE_SURVIVORS_TABLE,
            quarantine.CONSTRAINT_REJECTS_TABLE,
            REPAIR_CONFLICTS,
            *history_tables,
        ]
    )
    for name, schema in history_tables.items() if options.keep_history else ():
        update.create(name, schema)


def create_warehouse(store: TableStore) -> None:
    """Create the warehouse schema, or re-create it if the location is already loaded."""
    with store.update() as update:
        reset_star_tables(update)
