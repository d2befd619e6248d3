"""The ten source entities, with their columns, expected data types and validation rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

from tillhouse.functions.parsing import is_blank

ID = "bigint"
TEXT = "string"
DATE = "date"
MONEY = "decimal(12,2)"
MEASURE = "decimal(10,2)"
PERCENT = "decimal(5,2)"


@dataclass(frozen=True)
class ValidationRule:
    """A rule that rejects a row with `reason` unless the condition built by `requires` is true.

    The condition can reference each column's parsed value by name, and its raw string as
    `sent.<name>`.
    """

    reason: str
    requires: Callable[[], Column]


@dataclass(frozen=True, eq=False)
class Entity:
    """The schema and validation rules for one type of source file. The first column is its ID."""

    name: str
    columns: Mapping[str, str]
    rules: tuple[ValidationRule, ...] = ()

    @property
    def id(self) -> str:
        return next(iter(self.columns))

    @property
    def id_columns(self) -> list[str]:
        return [name for name, dtype in self.columns.items() if dtype == ID]

    @property
    def readings(self) -> dict[str, str]:
        """The target types of the numeric and date columns, which are staged as strings."""
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if dtype not in (ID, TEXT)
        }

    @property
    def raw_schema(self) -> str:
        """The batch staging schema: IDs and `batch_no` are bigints, other columns are strings."""
        fields = [
            f"{name} {ID if dtype == ID else TEXT}"
            for name, dtype in self.columns.items()
        ]
        return ", ".join([fields[0], "batch_no bigint", *fields[1:]])

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def source_table(self) -> str:
        return f"src_{self.name}"

    @property
    def staged_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def clean_table(self) -> str:
        return f"clean_{self.name}"


INVALID_DATE = "Fecha inválida"


def _is_missing_or_parsable(name: str) -> Column:
    """Check that the column either parsed successfully or is blank in the source."""
    return isnotnull(name) | is_blank(col("sent")[name])


CATEGORIES = Entity(
    "categories",
    {"category_id": ID, "category_name": TEXT, "category_description": TEXT},
)
CUSTOMERS = Entity(
    "customers",
    {
        "customer_id": ID,
        "customer_code": TEXT,
        "customer_name": TEXT,
        "gender": TEXT,
        "birth_date": DATE,
        "city": TEXT,
        "province": TEXT,
        "region": TEXT,
        "customer_type": TEXT,
        "registration_date": DATE,
    },
    (
        ValidationRule(
            INVALID_DATE,
            lambda: _is_missing_or_parsable("birth_date")
            & _is_missing_or_parsable("registration_date"),
        ),
    ),
)
EMPLOYEES = Entity(
    "employees",
    {
        "employee_id": ID,
        "employee_name": TEXT,
        "store_id": ID,
        "role": TEXT,
        "hire_date": DATE,
        "salary_band": TEXT,
    },
)
ORDER_DETAILS = Entity(
    "order_details",
    {
        "order_detail_id": ID,
        "order_id": ID,
        "product_id": ID,
        "quantity": MEASURE,
        "unit_price": MONEY,
        "discount_pct": PERCENT,
        "gross_amount": MONEY,
        "discount_amount": MONEY,
        "net_amount": MONEY,
    },
    (
        ValidationRule("Cantidad<=0", lambda: col("quantity") > 0),
        ValidationRule("Precio<0", lambda: col("unit_price") >= 0),
        ValidationRule("Descuento<0", lambda: col("discount_pct") >= 0),
        ValidationRule("Neto<0", lambda: col("net_amount") >= 0),
    ),
)
ORDERS = Entity(
    "orders",
    {
        "order_id": ID,
        "order_number": TEXT,
        "order_date": DATE,
        "order_time": TEXT,
        "store_id": ID,
        "customer_id": ID,
        "employee_id": ID,
        "payment_method_id": ID,
        "promotion_id": ID,
        "gross_amount": MONEY,
        "discount_amount": MONEY,
        "net_amount": MONEY,
    },
    (
        ValidationRule("Monto Neto<0/Nulo", lambda: col("net_amount") >= 0),
        ValidationRule(INVALID_DATE, lambda: isnotnull("order_date")),
    ),
)
PAYMENT_METHODS = Entity(
    "payment_methods", {"payment_method_id": ID, "payment_method_name": TEXT}
)
PRODUCTS = Entity(
    "products",
    {
        "product_id": ID,
        "sku": TEXT,
        "product_name": TEXT,
        "category_id": ID,
        "category_name": TEXT,
        "brand": TEXT,
        "supplier_id": ID,
        "unit": TEXT,
        "unit_cost": MONEY,
        "list_price": MONEY,
        "active_flag": TEXT,
    },
    (
        ValidationRule("Costo<0/Nulo", lambda: col("unit_cost") >= 0),
        ValidationRule("Precio<0/Nulo", lambda: col("list_price") >= 0),
    ),
)
PROMOTIONS = Entity(
    "promotions", {"promotion_id": ID, "promotion_name": TEXT, "discount_pct": PERCENT}
)
STORES = Entity(
    "stores",
    {
        "store_id": ID,
        "store_name": TEXT,
        "city": TEXT,
        "province": TEXT,
        "region": TEXT,
        "store_type": TEXT,
        "surface_m2": MEASURE,
        "opening_date": DATE,
    },
    (
        ValidationRule("Superficie<=0/Nula", lambda: col("surface_m2") > 0),
        ValidationRule(INVALID_DATE, lambda: _is_missing_or_parsable("opening_date")),
    ),
)
SUPPLIERS = Entity(
    "suppliers",
    {"supplier_id": ID, "supplier_name": TEXT, "city": TEXT, "country": TEXT},
)

# Entities ingested in batches. Suppliers arrive only as files.
BATCHED_ENTITIES = (
    CATEGORIES,
    CUSTOMERS,
    EMPLOYEES,
    ORDER_DETAILS,
    ORDERS,
    PAYMENT_METHODS,
    PRODUCTS,
    PROMOTIONS,
    STORES,
)
ENTITIES = (*BATCHED_ENTITIES, SUPPLIERS)
VALIDATED_ENTITIES = (PRODUCTS, STORES, CUSTOMERS, ORDERS, ORDER_DETAILS)
# Source entities for the star schema. The others are only staged.
STAR_SOURCES = (*VALIDATED_ENTITIES, CATEGORIES)
