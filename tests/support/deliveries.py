"""Source row builders with valid defaults. All people, products and stores are fictional."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse import Batch, Staging
from tillhouse.sources import entities
from tillhouse.sources.entities import Entity
from tillhouse.sources.staging import (
    LANDING_FILES,
    LOAD_BATCHES,
    NAME_DICTIONARY,
    SCHEMAS,
)

NAME_ENTRIES = [
    {"entry_no": 1, "name_key": "juan", "gender": "Masculino"},
    {"entry_no": 2, "name_key": "mariano", "gender": "Masculino"},
    {"entry_no": 3, "name_key": "maria", "gender": "Femenino"},
    {"entry_no": 4, "name_key": "sofia", "gender": "Femenino"},
    {"entry_no": 5, "name_key": "paz", "gender": "Femenino"},
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SourceRow(NamedTuple):
    """A source record and the entity it belongs to."""

    entity: Entity
    values: dict


def make_source_row(
    entity: Entity, source_id: int, batch_no: int = 0, **values
) -> SourceRow:
    null_values = dict.fromkeys(entity.columns)
    return SourceRow(
        entity, {**null_values, entity.id: source_id, "batch_no": batch_no, **values}
    )


def customer(customer_id: int, batch_no: int = 0, **values) -> SourceRow:
    defaults = {
        "customer_code": f"C{customer_id}",
        "customer_name": f"Cliente {customer_id}",
        "gender": "F",
        "birth_date": "1990-05-20",
        "city": "Posadas",
        "province": "Misiones",
        "customer_type": "Minorista",
        "registration_date": "2020-01-01",
    }
    return make_source_row(
        entities.CUSTOMERS, customer_id, batch_no, **defaults | values
    )


def product(product_id: int, batch_no: int = 0, **values) -> SourceRow:
    defaults = {
        "sku": f"P{product_id}",
        "product_name": f"Producto {product_id}",
        "category_id": 1,
        "category_name": "Bebidas",
        "brand": "Marca",
        "unit": "unidad",
        "unit_cost": "6",
        "list_price": "10",
        "active_flag": "Y",
    }
    return make_source_row(entities.PRODUCTS, product_id, batch_no, **defaults | values)


def shop(store_id: int, batch_no: int = 0, **values) -> SourceRow:
    defaults = {
        "city": "Posadas",
        "province": "Misiones",
        "region": "NEA",
        "surface_m2": "100",
        "opening_date": "2015-01-01",
    }
    return make_source_row(entities.STORES, store_id, batch_no, **defaults | values)


def order(order_id: int, batch_no: int = 0, **values) -> SourceRow:
    defaults = {
        "order_date": "2024-01-05",
        "store_id": 1,
        "customer_id": 1,
        "net_amount": "10",
    }
    return make_source_row(entities.ORDERS, order_id, batch_no, **defaults | values)


def line(order_detail_id: int, batch_no: int = 0, **values) -> SourceRow:
    defaults = {
        "order_id": 1,
        "product_id": 1,
        "quantity": "1",
        "unit_price": "10",
        "discount_pct": "0",
        "discount_amount": "0",
        "net_amount": "10",
    }
    return make_source_row(
        entities.ORDER_DETAILS, order_detail_id, batch_no, **defaults | values
    )


def run_ts(batch_no: int) -> datetime:
    """Return the batch's run timestamp. Batches run at 23:30 every ten days from 2024-01-10."""
    return datetime(2024, 1, 10, 23, 30) + timedelta(days=10 * batch_no)


def run_date(batch_no: int) -> date:
    return run_ts(batch_no).date()


def get_entity_records(rows: Iterable[SourceRow], entity: Entity) -> list[dict]:
    return [row.values for row in rows if row.entity is entity]


def to_arrow_table(table_name: str, records: Sequence[dict]) -> pa.Table:
    """Convert records to an Arrow table using the staging table's declared schema."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        records, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def _batch_count(rows: Sequence[SourceRow]) -> int:
    return max((row.values["batch_no"] for row in rows), default=0) + 1


def make_staging(spark, *rows: SourceRow, batches: int | None = None) -> Staging:
    """Build a Staging from rows. `batches` defaults to their highest batch number plus one."""
    entity_dfs = {
        entity: spark.createDataFrame(
            to_arrow_table(entity.source_table, get_entity_records(rows, entity))
        )
        for entity in {row.entity for row in rows}
    }
    load_batches = [
        Batch(batch_no, run_ts(batch_no))
        for batch_no in range(batches or _batch_count(rows))
    ]
    names_df = spark.createDataFrame(to_arrow_table(NAME_DICTIONARY, NAME_ENTRIES))
    return Staging.from_frames(
        spark, load_batches, entity_dfs, name_dictionary=names_df
    )


def add_file(folder: Path, table_name: str, records: Sequence[dict]) -> None:
    """Atomically add a Parquet file to a staging table."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table_name, records), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"{uuid4().hex}.parquet")


def add_rows(folder: Path, rows: Sequence[SourceRow]) -> None:
    for entity in entities.BATCHED_ENTITIES:
        add_file(folder, entity.source_table, get_entity_records(rows, entity))


def register_batches(folder: Path, *batch_numbers: int) -> None:
    add_file(
        folder,
        LOAD_BATCHES,
        [{"batch_no": n, "run_ts": run_ts(n)} for n in batch_numbers],
    )


def write_tables(
    folder: Path,
    rows: Sequence[SourceRow],
    batches: int | None = None,
    files: Sequence[dict] = (),
) -> str:
    """Write all staging tables to a folder and return its path."""
    add_rows(folder, rows)
    register_batches(folder, *range(batches or _batch_count(rows)))
    add_file(folder, NAME_DICTIONARY, NAME_ENTRIES)
    add_file(folder, LANDING_FILES, files)
    return str(folder)


def csv_text(columns: Sequence[str], records: Iterable[dict], **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def write_drop(folder: Path, *rows: SourceRow) -> str:
    """Write one CSV file per entity to a drop folder and return its path."""
    folder.mkdir(parents=True)
    for entity in {row.entity for row in rows}:
        text = csv_text(list(entity.columns), get_entity_records(rows, entity))
        (folder / entity.file_name).write_bytes(text.encode())
    return str(folder)
