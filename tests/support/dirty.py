"""Generators for synthetic batches and files with deliberate data quality issues.

Values are drawn from small pools so that edge cases occur often: duplicates, shared business
keys, redelivered orders and sales on the effective date of a dimension change.
"""

from __future__ import annotations

import csv
from datetime import timedelta
from random import Random

from tests.support.deliveries import SourceRow, csv_text, run_date, make_source_row
from tillhouse.sources.entities import (
    CATEGORIES,
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    ORDER_DETAILS,
    ORDERS,
    PAYMENT_METHODS,
    PRODUCTS,
    PROMOTIONS,
    STORES,
    Entity,
)

BATCHES = 6
LINES_PER_TICKET = 5

# Entity -> (number of distinct IDs, batches that omit the entity).
_ENTITY_GENERATION_SPECS = {
    CATEGORIES: (4, {1, 4}),
    CUSTOMERS: (40, set()),
    EMPLOYEES: (5, {2}),
    PAYMENT_METHODS: (3, {1, 2}),
    PRODUCTS: (14, {4}),
    PROMOTIONS: (3, {3}),
    STORES: (6, {2}),
    ORDERS: (80, {3}),
}
_BATCH_WITHOUT_CATEGORY_NAMES = 2

_BAD_NUMBERS = [
    None,
    "",
    " ",
    "-1",
    "0",
    "-0.0",
    "abc",
    "12,50",
    "NaN",
    "1e12",
    "$ 4",
    "٣",
]
_BAD_DATES = [None, "", " \t", "2024-02-30", "05/01/2024", "2024-1-5", "0000-01-01"]
_AMOUNTS = ["10", " 10.00 ", "10.01", "10.02", "1.003e1", "+25.5", "7.005"]
_DAYS = [
    str(run_date(n) + timedelta(days=offset))
    for n in range(-1, BATCHES)
    for offset in (-3, 0)
]

_VALUE_POOLS = {
    "customer_name": [
        *(
            "Juan Paz",
            "juan  paz ",
            "JUAN PAZ",
            "María Sosa",
            "Maria Sosa",
            "Mari\u0301a Sosa",
        ),
        *("Mariano Gil", "Sofía Ríos", 'Gil, "Tito"\nHijo', "", None),
    ],
    "gender": ["F", "M", "F", "M", "f", " F", None],
    "birth_date": [
        "1980-02-29",
        "1980-02-29",
        "1995-01-20",
        " 2000-01-30",
        "2031-06-01",
        None,
    ],
    "city": ["Paraná", "Paraná", "parana", "No Informado", None],
    "province": ["Entre Ríos", "Entre Ríos", "Chaco", None],
    "region": ["NEA", "Centro", "Desconocido", None],
    "customer_type": ["Minorista", "Empresa", "x" * 51, None],
    "product_name": ["Yerba suave", "Yerba", "Queso duro", "", None],
    "category_name": ["Bebidas", "Bebidas", " Bebidas\t", "BEBIDAS", None],
    "unit": ["unidad", "kg", "KG ", "litro", None],
    "active_flag": ["Y", "Y", "Y", "N", "y", None],
    "quantity": ["1", "2.", ".5", "1.25", "0.004"],
    "discount_pct": ["0", "0.0", "5", "5.0", "999.99", "999.995"],
    "surface_m2": ["100", "100.0", "250.5"],
    "order_date": _DAYS,
    "registration_date": ["2020-01-01"] * len(_DAYS) + _DAYS,
    "opening_date": ["2015-01-01"] * len(_DAYS) + _DAYS,
}


def _random_value(rng: Random, source_id: int, column: str, dtype: str):
    if column in ("customer_code", "sku", "order_number"):
        edge_case_keys = [
            f"K{source_id + 1}",
            f"k{source_id}",
            "N/A",
            " ",
            "K" * 11,
            None,
        ]
        return f"K{source_id}" if rng.random() < 0.75 else rng.choice(edge_case_keys)
    if dtype == "bigint":
        max_id = next(
            (
                id_count
                for e, (id_count, _) in _ENTITY_GENERATION_SPECS.items()
                if e.id == column
            ),
            3,
        )
        return (
            rng.randint(1, max_id)
            if rng.random() < 0.9
            else rng.choice([None, -1, 999])
        )
    if dtype == "string":
        return rng.choice(_VALUE_POOLS.get(column, ["uno", "dos", None]))
    valid_values, bad_values = (
        (_DAYS, _BAD_DATES) if dtype == "date" else (_AMOUNTS, _BAD_NUMBERS)
    )
    return rng.choice(
        _VALUE_POOLS.get(column, valid_values) if rng.random() < 0.95 else bad_values
    )


def _random_row_values(
    rng: Random, entity: Entity, source_id: int, previous: dict | None = None
) -> dict:
    """Generate a row's values, reusing most from the same ID's `previous` version if given."""
    return {
        column: (
            previous[column]
            if previous and rng.random() < 0.8
            else _random_value(rng, source_id, column, dtype)
        )
        for column, dtype in entity.columns.items()
        if column != entity.id
    }


def batches(seed: int) -> list[SourceRow]:
    """Generate the rows of all batches in random order, including some duplicates."""
    rng, rows, latest_values = Random(seed), [], {}

    def emit_row(entity: Entity, source_id: int, batch_no: int, **overrides) -> None:
        values = _random_row_values(
            rng, entity, source_id, latest_values.get((entity, source_id))
        )
        latest_values[entity, source_id] = values
        copies = 2 if rng.random() < 0.1 else 1
        rows.extend(
            [make_source_row(entity, source_id, batch_no, **values | overrides)]
            * copies
        )

    for batch_no in range(BATCHES):
        for entity, (id_count, skipped_batches) in _ENTITY_GENERATION_SPECS.items():
            omit_category_name = (
                entity is PRODUCTS and batch_no == _BATCH_WITHOUT_CATEGORY_NAMES
            )
            sampled_ids = rng.sample(
                range(1, id_count + 1),
                0 if batch_no in skipped_batches else id_count * 2 // 3,
            )
            for source_id in sampled_ids:
                emit_row(
                    entity,
                    source_id,
                    batch_no,
                    **{"category_name": None} if omit_category_name else {},
                )
                line_offsets = (
                    range(rng.randint(0, LINES_PER_TICKET)) if entity is ORDERS else ()
                )
                for offset in line_offsets:
                    order_key = {"order_id": source_id} if rng.random() < 0.95 else {}
                    emit_row(
                        ORDER_DETAILS,
                        source_id * LINES_PER_TICKET + offset,
                        batch_no,
                        **order_key,
                    )
    rng.shuffle(rows)
    return rows


def landed_files(seed: int, drops: int = 15) -> list[dict]:
    """Generate drops with missing, unrecognized, reordered and malformed files."""
    rng, files = Random(seed), []
    for drop_id in range(drops):
        for entity in rng.sample(ENTITIES, 7):
            name = entity.file_name if rng.random() < 0.95 else entity.file_name.upper()
            metadata = {
                "file_id": len(files),
                "drop_id": drop_id,
                "load_type": "fit"[drop_id % 3],
            }
            files.append(
                {
                    **metadata,
                    "file_name": name,
                    "content": _random_file_content(rng, entity),
                }
            )
    return files


def _random_file_content(rng: Random, entity: Entity) -> str | None:
    columns = [column for column in (*entity.columns, "extra") if rng.random() < 0.8]
    rng.shuffle(columns)
    ids = rng.choices([1, 2, 3, " +4 ", "5.0", "9" * 20, None], k=rng.randint(0, 8))
    text = csv_text(
        columns,
        [
            {**_random_row_values(rng, entity, 1), entity.id: source_id}
            for source_id in ids
        ],
        lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    edge_cases = [
        None,
        "",
        text + '"open',
        text + "," * 20,
        "\ufeff" + text,
        text.rstrip(),
    ]
    return text if rng.random() < 0.7 else rng.choice(edge_cases)
