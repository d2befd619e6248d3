"""SCD Type 1 dimensions of the extended star schema. Members keep only their latest values."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, max_by

from tillhouse.frames import literal_frame
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.numbering import assign_keys, last_key
from tillhouse.plans.dimensions.model import UNKNOWN_KEY
from tillhouse.sources.entities import EMPLOYEES, PAYMENT_METHODS, PROMOTIONS, Entity
from tillhouse.sources.lookups import UNKNOWN
from tillhouse.sources.staging import Staging
from tillhouse.storage.blocks import BlockPartitioning
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Transaction


class LabelDimension(NamedTuple):
    """A dimension with one member per `entity` id. `label` is the column holding its name."""

    table: str
    surrogate_key: str
    entity: Entity
    label: str


EMPLOYEE = LabelDimension("dim_empleado", "sk_empleado", EMPLOYEES, "employee_name")
PAYMENT_METHOD = LabelDimension(
    "dim_medio_pago", "sk_medio_pago", PAYMENT_METHODS, "payment_method_name"
)
PROMOTION = LabelDimension(
    "dim_promocion", "sk_promocion", PROMOTIONS, "promotion_name"
)
LABEL_DIMENSIONS = (EMPLOYEE, PAYMENT_METHOD, PROMOTION)


def create(update: Transaction, dimension: LabelDimension) -> None:
    """Create or replace the dimension table and seed it with the unknown member."""
    key = dimension.surrogate_key
    entity = dimension.entity
    columns = {
        key: "bigint",
        **entity.columns,
        "first_batch": "bigint",
        "batch_no": "bigint",
    }
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    unknown = {key: UNKNOWN_KEY, entity.id: UNKNOWN_KEY, dimension.label: UNKNOWN}
    update.create(dimension.table, schema, BlockPartitioning(entity.id))
    update.append(
        dimension.table,
        literal_frame(update.spark, [map(unknown.get, columns)], schema),
    )


def merge(
    update: Transaction, staging: Staging, dimension: LabelDimension
) -> DataFrame:
    """Upsert members with their latest values, assigning the next surrogate keys to new ones.

    Returns all members except the unknown member.
    """
    table, key, entity, _ = dimension
    is_known = col(key) != UNKNOWN_KEY
    if entity not in staging.absent:
        source_rows = staging.valid_with_repeats(entity).withColumn(
            "first_batch", col("batch_no")
        )
        existing = update.read(table, ids=source_rows.select(entity.id)).filter(
            is_known
        )
        value_columns = [
            name for name in (*entity.columns, "batch_no") if name != entity.id
        ]
        members = materialize(
            union_all([existing, source_rows])
            .groupBy(entity.id)
            .agg(
                *(F.min(name).alias(name) for name in (key, "first_batch")),
                *(max_by(name, "batch_no").alias(name) for name in value_columns),
            )
        )
        new_members = assign_keys(
            members.filter(isnull(key)),
            key,
            spread_by=entity.id,
            order_by=[entity.id],
            batch="first_batch",
            after=last_key(update.read(table), key),
        )
        update.upsert(table, members.filter(isnotnull(key)), key, new_members)
    return update.read(table).filter(is_known)


def lookup_surrogate_key(
    orders: DataFrame, dimension: LabelDimension, members: DataFrame
) -> DataFrame:
    """Replace the dimension's source id on each order with its surrogate key.

    Orders get the unknown key if the member is missing or first arrived in a later batch.
    """
    key = dimension.surrogate_key
    source_id = dimension.entity.id
    key_lookup = members.select(source_id, key, "first_batch")
    joined = lookup(
        orders, key_lookup, source_id, where=col("first_batch") <= col("batch_no")
    )
    return joined.fillna({key: UNKNOWN_KEY}).drop(source_id, "first_batch")
