"""Test the landing backlog load against the same records loaded as a regular batch."""

import re
from datetime import timedelta

import pytest

from tests.support import by_hand, dirty
from tests.support.deliveries import (
    add_file,
    csv_text,
    line,
    run_ts,
    make_source_row,
    shop,
    make_staging,
    get_entity_records,
    write_tables,
)
from tests.support.results import assert_columns, assert_same_as_sql, rows
from tillhouse import initial_load
from tillhouse.cli import main
from tillhouse.plans.statements import prepend_source_ctes
from tillhouse.plans.warehouse.backlog import RECONCILIATION_TABLE
from tillhouse.plans.warehouse.queries import landing_backlog_load
from tillhouse.sources.entities import (
    CATEGORIES,
    ORDER_DETAILS,
    PRODUCTS,
    VALIDATED_ENTITIES,
)
from tillhouse.sources.staging import LOAD_BATCHES
from tillhouse.storage.tables import TableStore

pytestmark = pytest.mark.slow


def parse_id(text):
    match = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", text or "", re.ASCII)
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def parse_records(content, entity):
    """Yield each record's values for the entity columns in the header. Skip malformed files."""
    header, *lines = by_hand.parse_csv(content or "") or [[]]
    for fields in lines if all(len(fields) <= len(header) for fields in lines) else ():
        fields = fields + [""] * len(header)
        present_columns = entity.columns.keys() & header
        values = {name: fields[header.index(name)] or None for name in present_columns}
        yield values | {name: parse_id(values.get(name)) for name in entity.id_columns}


def merge_into_batch(files, batch_no):
    incremental_files = [file for file in files if file["load_type"] == "i"]
    contents = {
        (file["drop_id"], file["file_name"]): file["content"]
        for file in incremental_files
    }
    latest_records = {}
    for drop_id in sorted({drop_id for drop_id, _ in contents}):
        category_names = {None: None}
        for category in parse_records(
            contents.get((drop_id, CATEGORIES.file_name)), CATEGORIES
        ):
            category_names.setdefault(
                category["category_id"], category.get("category_name")
            )
        for entity in VALIDATED_ENTITIES:
            for values in parse_records(
                contents.get((drop_id, entity.file_name)), entity
            ):
                if entity is PRODUCTS:
                    name = values.get(
                        "category_name", category_names.get(values["category_id"])
                    )
                    values["category_name"] = name or "Sin Categoría"
                if (source_id := values[entity.id]) is not None:
                    latest_records[entity, source_id] = make_source_row(
                        entity, source_id, batch_no, **values
                    )
    return list(latest_records.values())


def make_landing_records(drop_id, source_rows, load_type="i"):
    return [
        {
            "file_id": 100 * drop_id + index,
            "drop_id": drop_id,
            "load_type": load_type,
            "file_name": entity.file_name,
            "content": csv_text(
                list(entity.columns), get_entity_records(source_rows, entity)
            ),
        }
        for index, entity in enumerate(VALIDATED_ENTITIES)
    ]


def test_backlog_load_matches_single_batch_of_latest_records(
    spark, tmp_path, dirty_rows
):
    files = dirty.landed_files(seed=3, drops=40)
    files += make_landing_records(-2, dirty_rows[:300]) + make_landing_records(
        -1, dirty.batches(seed=8)[:300]
    )
    result_df = landing_backlog_load(
        spark, write_tables(tmp_path / "in", dirty_rows, files=files)
    )

    reference_dir = tmp_path / "extended"
    batch_no = dirty.BATCHES
    write_tables(
        reference_dir, dirty_rows + merge_into_batch(files, batch_no), dirty.BATCHES
    )
    backlog_run_ts = run_ts(batch_no - 1) + timedelta(days=1)
    add_file(
        reference_dir, LOAD_BATCHES, [{"batch_no": batch_no, "run_ts": backlog_run_ts}]
    )
    sql = prepend_source_ctes(
        f"SELECT * FROM incremental_load WHERE last_updated = '{backlog_run_ts}'"
    )
    assert_same_as_sql(result_df, str(reference_dir), sql)
    assert_columns(result_df, "landing_backlog_load")
    assert len(rows(result_df.select("inserted_batch").distinct())) > 1


def test_backlog_reconciles_all_records_and_files(spark, tmp_path, store):
    initial_load(store, make_staging(spark, shop(1)))
    files = make_landing_records(
        1, [line(1), line(1), line(2), line("x")]
    ) + make_landing_records(2, [line(2, quantity="0")])
    files += make_landing_records(3, [line(3)], load_type="t")
    # Add a synthetic malformed file with an unterminated quote.
    files += [make_landing_records(4, [])[0] | {"content": '"open'}]
    command = [
        "backlog",
        store.folder.location,
        write_tables(tmp_path / "in", [], files=files),
    ]
    assert main([*command, "--run-time", "2024-02-01"]) == 0
    assert main([*command, "--run-time", "2024-02-01"]) == 1

    store = TableStore(spark, store.folder.location)
    assert rows(store.read(RECONCILIATION_TABLE)) == [
        (ORDER_DETAILS.staged_table, 5, 1, 3, 0, 1)
    ]
    assert rows(store.read("staged_files").filter("status = 'ERROR'"), "drop_id") == [
        (4,)
    ]
