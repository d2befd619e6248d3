"""Schemas, source mappings and tracked columns of the three SCD Type 2 dimensions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.dates import BEGINNING_OF_TIME, age
from tillhouse.functions.text import trimmed
from tillhouse.operators.versioning import TrackedColumn
from tillhouse.sources.entities import (
    CUSTOMERS,
    ID,
    MEASURE,
    MONEY,
    PRODUCTS,
    STORES,
    TEXT,
    Entity,
)
from tillhouse.sources.lookups import NOT_REPORTED, UNKNOWN
from tillhouse.sources.staging import INITIAL_BATCH

UNKNOWN_KEY = -1
UNKNOWN_CODE = "N/A"
CENT = Decimal("0.01")


@dataclass(frozen=True)
class Attribute:
    """A dimension column, with its `source` column and its value for the unknown member."""

    name: str
    type: str
    source: str | None = None
    unknown: Any = UNKNOWN


@dataclass(frozen=True, eq=False)
class Dimension:
    """An SCD Type 2 dimension. Version 0 is the unknown member, used for unmatched sales.

    `derive` returns extra source columns computed from a clean row and its `run_date`, including
    the `fecha_inicio` of a key's first version. `dictionary` names the table that maps source ids
    to business keys, if the two differ. `version_column` names the version column on sales rows.
    """

    name: str
    table: str
    entity: Entity
    surrogate_key: str
    version_column: str
    key: Attribute
    attributes: tuple[Attribute, ...]
    tracked: tuple[TrackedColumn, ...]
    derive: Callable[[], dict[str, Column]]
    dictionary: str | None = None

    @property
    def business_key(self) -> str:
        return self.key.name

    @property
    def unresolved_id(self) -> str:
        """The column that preserves the source id of a sale assigned to the unknown member."""
        return f"unresolved_{self.entity.id}"

    @property
    def attribute_names(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def columns(self) -> list[Attribute]:
        return [
            Attribute(self.surrogate_key, ID, unknown=UNKNOWN_KEY),
            self.key,
            Attribute("version", "int", unknown=0),
            *self.attributes,
            Attribute("fecha_inicio", "date", unknown=BEGINNING_OF_TIME),
            Attribute("fecha_fin", "date", unknown=None),
            Attribute("es_actual", "boolean", unknown=True),
            Attribute("opened_batch", ID, unknown=INITIAL_BATCH),
            Attribute("closed_batch", ID, unknown=None),
        ]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)

    @property
    def unknown_member(self) -> dict[str, Any]:
        return {column.name: column.unknown for column in self.columns}


def _derive_customer_columns() -> dict[str, Column]:
    return {
        "age": age("birth_date", "run_date"),
        "city": coalesce("city", lit(NOT_REPORTED)),
        "province": coalesce("province", lit(NOT_REPORTED)),
        "fecha_inicio": coalesce("registration_date", lit(BEGINNING_OF_TIME)),
    }


def _derive_product_columns() -> dict[str, Column]:
    """Derive a product's category name and effective start date.

    Products in the initial batch start at `BEGINNING_OF_TIME`, later ones on their first run date.
    """
    is_initial_batch = col("batch_no") == INITIAL_BATCH
    category = col("category_name")
    return {
        "category_name": when(is_initial_batch, category).otherwise(trimmed(category)),
        "fecha_inicio": when(is_initial_batch, BEGINNING_OF_TIME).otherwise(
            col("run_date")
        ),
    }


def _derive_store_columns() -> dict[str, Column]:
    return {"fecha_inicio": coalesce("opening_date", lit(BEGINNING_OF_TIME))}


CUSTOMER = Dimension(
    name="customer",
    table="dim_cliente",
    entity=CUSTOMERS,
    surrogate_key="sk_cliente",
    version_column="cliente_version",
    key=Attribute("id_cliente_bk", TEXT, "customer_code", UNKNOWN_CODE),
    attributes=(
        Attribute("genero", TEXT, "gender", NOT_REPORTED),
        Attribute("edad", "int", "age", None),
        Attribute("tipo_cliente", TEXT, "customer_type"),
        Attribute("ciudad_cliente", TEXT, "city"),
        Attribute("provincia_cliente", TEXT, "province"),
    ),
    tracked=(TrackedColumn("ciudad_cliente"), TrackedColumn("provincia_cliente")),
    derive=_derive_customer_columns,
    dictionary="dict_clientes",
)

PRODUCT = Dimension(
    name="product",
    table="dim_producto",
    entity=PRODUCTS,
    surrogate_key="sk_producto",
    version_column="producto_version",
    key=Attribute("id_producto_bk", TEXT, "sku", UNKNOWN_CODE),
    attributes=(
        Attribute("producto_nombre", TEXT, "product_name"),
        Attribute("marca_nombre", TEXT, "brand"),
        Attribute("categoria_nombre", TEXT, "category_name"),
        Attribute("costo_unidad", MONEY, "unit_cost", 0),
        Attribute("precio_lista", MONEY, "list_price", 0),
    ),
    tracked=(
        TrackedColumn("costo_unidad", tolerance=CENT),
        TrackedColumn("precio_lista", tolerance=CENT),
        TrackedColumn("categoria_nombre", compared_as=trimmed),
    ),
    derive=_derive_product_columns,
    dictionary="dict_productos",
)

STORE = Dimension(
    name="store",
    table="dim_sucursal",
    entity=STORES,
    surrogate_key="sk_sucursal",
    version_column="sucursal_version",
    key=Attribute("id_sucursal_bk", ID, "store_id", UNKNOWN_KEY),
    attributes=(
        Attribute("superficie_m2", MEASURE, "surface_m2", 0),
        Attribute("ciudad_sucursal", TEXT, "city"),
        Attribute("provincia_sucursal", TEXT, "province"),
    ),
    tracked=(
        TrackedColumn("superficie_m2"),
        TrackedColumn("ciudad_sucursal"),
        TrackedColumn("provincia_sucursal"),
    ),
    derive=_derive_store_columns,
)

DIMENSIONS = (CUSTOMER, PRODUCT, STORE)
ID_MAPPED_DIMENSIONS = (CUSTOMER, PRODUCT)
