"""Data integrity checks for a loaded warehouse.

`CONSTRAINTS` are the declared keys and column limits, some of which dirty source data can violate.
`INVARIANTS` hold after every load regardless of input, so a violation indicates corrupted tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lead, struct

from tillhouse.functions.measures import row_hash
from tillhouse.operators.constraints import (
    TableConstraints,
    RowRule,
    check,
    not_null,
    required_text,
    count_violations,
)
from tillhouse.operators.deliveries import history_window
from tillhouse.operators.joins import union_all
from tillhouse.plans.dimensions.calendar import CALENDAR_TABLE
from tillhouse.plans.dimensions.model import CUSTOMER, DIMENSIONS, PRODUCT, STORE
from tillhouse.plans.facts.changelog import CHANGELOG_TABLE, DELETE, INSERT, UPDATE
from tillhouse.plans.facts.rows import MEASURES
from tillhouse.plans.warehouse.audit import RUN_LOG_TABLE
from tillhouse.plans.warehouse.schema import FACT
from tillhouse.storage.tables import TableStore

CONSTRAINTS = (
    TableConstraints(CALENDAR_TABLE, "sk_tiempo"),
    TableConstraints(
        CUSTOMER.table,
        CUSTOMER.surrogate_key,
        (
            *required_text("id_cliente_bk", 10),
            *required_text("tipo_cliente", 50),
            *required_text("ciudad_cliente", 100),
            *required_text("provincia_cliente", 100),
        ),
    ),
    TableConstraints(
        PRODUCT.table,
        PRODUCT.surrogate_key,
        (
            *required_text("id_producto_bk", 8),
            *required_text("producto_nombre", 150),
            *required_text("marca_nombre", 100),
            *required_text("categoria_nombre", 100),
        ),
    ),
    TableConstraints(
        STORE.table,
        STORE.surrogate_key,
        (
            *required_text("ciudad_sucursal", 100),
            *required_text("provincia_sucursal", 50),
        ),
    ),
    TableConstraints(
        FACT,
        "sk_venta",
        [check("cantidad_vendida", lambda quantity: quantity > 0)],
        [
            ("sk_tiempo", CALENDAR_TABLE),
            *((dim.surrogate_key, dim.table) for dim in DIMENSIONS),
        ],
    ),
)

# `next` is the following SCD2 version. Only the last is current, and date ranges are contiguous.
_HISTORY_RULES = (
    *not_null("fecha_inicio"),
    check("es_actual", lambda is_current: is_current == isnull("next")),
    check("fecha_fin", lambda end_date: end_date.eqNullSafe(col("next.fecha_inicio"))),
    RowRule("version", "CHECK", lambda version: col("next.version") != version + 1),
)

INVARIANTS = (
    TableConstraints(
        CALENDAR_TABLE,
        row_rules=not_null(
            "fecha_completa", "dia_nro", "mes_nro", "anio_nro", "temporada"
        ),
    ),
    TableConstraints(CUSTOMER.table, row_rules=(*not_null("genero"), *_HISTORY_RULES)),
    TableConstraints(
        PRODUCT.table,
        row_rules=(*not_null("costo_unidad", "precio_lista"), *_HISTORY_RULES),
    ),
    TableConstraints(
        STORE.table, row_rules=(*not_null("superficie_m2"), *_HISTORY_RULES)
    ),
    TableConstraints(
        FACT,
        row_rules=(
            *not_null("nro_ticket", *MEASURES, "last_updated"),
            check("row_hash", lambda stored_hash: stored_hash == row_hash(*MEASURES)),
        ),
    ),
    TableConstraints(
        CHANGELOG_TABLE,
        "id_cambio",
        (
            *not_null("nro_ticket", "fecha_cambio", "ejecucion_etl"),
            check(
                "tipo_cambio",
                lambda change_type: change_type.isin(INSERT, UPDATE, DELETE),
            ),
        ),
    ),
    TableConstraints(
        RUN_LOG_TABLE, "id_log", not_null("script_nombre", "estado", "filas_procesadas")
    ),
)


def check_constraints(store: TableStore) -> DataFrame:
    """Count the stored rows that violate each declared constraint."""
    return union_all(
        count_violations(constraints, store.read) for constraints in CONSTRAINTS
    )


def check_invariants(store: TableStore) -> DataFrame:
    """Count the stored rows that violate each invariant, excluding unknown members."""
    business_keys = {
        dimension.table: dimension.business_key for dimension in DIMENSIONS
    }

    def read_table(table: str) -> DataFrame:
        if table not in business_keys:
            return store.read(table)
        version_window = history_window(business_keys[table], by="version")
        next_version = lead(struct("version", "fecha_inicio")).over(version_window)
        return store.read(table).filter("version > 0").withColumn("next", next_version)

    return union_all(
        count_violations(invariants, read_table) for invariants in INVARIANTS
    )
