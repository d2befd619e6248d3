"""Streaming results must match batch results when rows arrive out of order across several runs."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import dirty
from tests.support.deliveries import (
    NAME_ENTRIES,
    add_file,
    add_rows,
    register_batches,
    customer,
    order,
    product,
    make_staging,
)
from tests.support.results import assert_same_as_sql, rows
from tillhouse import Staging, TableStore, catch_up
from tillhouse.plans.statements import statement
from tillhouse.plans.warehouse import audit
from tillhouse.plans.warehouse.progress import LoadProgress
from tillhouse.sources.staging import LANDING_FILES, NAME_DICTIONARY
from tillhouse.streaming import jobs, line_quarantine, warehouse
from tillhouse.streaming.jobs import STREAMS

RUNS = 4

# Stream name -> (result reader, name of the SQL query that defines the expected result).
RESULTS = {
    "landed_files": (lambda store: store.read("staging_totals"), "stream_stage_files"),
    "line_quarantine": (line_quarantine.outcomes, "stream_line_quarantine"),
    "products": (lambda store: store.read("current_products"), "stream_product_upsert"),
    "customer_moves": (
        lambda store: store.read("customer_addresses"),
        "stream_customer_moves",
    ),
    "store_sales": (
        lambda store: store.read("daily_store_sales"),
        "stream_daily_store_sales",
    ),
    "line_matching": (
        lambda store: store.read("matched_lines"),
        "stream_order_line_matching",
    ),
}


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "arrivals"


@pytest.fixture
def run(spark, folder, store):
    """Provide a function that runs a stream from persisted state only and returns its store."""

    def run_to_completion(name: str) -> TableStore:
        reopened = TableStore(spark, store.folder.location)
        STREAMS[name](str(folder), reopened).awaitTermination()
        return reopened

    return run_to_completion


def delete_last_commit(store: TableStore, stream_name: str) -> None:
    """Delete the last checkpoint commit to simulate a crash just after applying a micro-batch."""
    commits_dir = Path(store.folder.path(f"_checkpoints/{stream_name}/commits"))
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", RESULTS)
def test_stream_tolerates_reordering_restarts_and_replays(
    run, folder, store, dirty_rows, dirty_dir, name
):
    # Use narrow blocks so that each micro-batch affects only a subset of them.
    with store.update() as update:
        for table, (schema, partitioning) in getattr(jobs, name).TABLES.items():
            update.create(
                table, schema, partitioning and partitioning._replace(width=32)
            )
    files = dirty.landed_files(seed=7)
    register_batches(folder, *range(dirty.BATCHES))
    for run_index in range(RUNS):
        add_rows(folder, dirty_rows[run_index::RUNS] + dirty_rows[:50])
        add_file(folder, LANDING_FILES, files[run_index::RUNS] + files[:5])
        store = run(name)
        if run_index == 1:
            delete_last_commit(store, name)
    read_result, query_name = RESULTS[name]
    assert_same_as_sql(read_result(store), dirty_dir, statement(query_name))


def test_corrected_order_is_retracted_from_previous_daily_total(run, folder):
    add_rows(folder, [order(1, 1, order_date="2024-01-01")])
    run("store_sales")
    add_rows(
        folder,
        [order(1, 2, store_id=None, net_amount="7"), order(1, 0, net_amount="99")],
    )
    ((day, *totals),) = rows(run("store_sales").read("daily_store_sales"))
    assert (str(day), *totals) == ("2024-01-05", -1, 1, 7, 1)


def test_file_with_old_modification_time_is_processed(run, folder):
    add_rows(folder, [order(1)])
    run("store_sales")
    existing_files = set(folder.glob("*/*.parquet"))
    add_rows(folder, [order(2)])
    for file in set(folder.glob("*/*.parquet")) - existing_files:
        os.utime(file, (0, 0))
    assert rows(run("store_sales").read("daily_store_sales"), "ticket_count") == [(2,)]


def test_customer_in_unregistered_batch_is_processed_after_registration(run, folder):
    register_batches(folder, 0)
    add_rows(folder, [customer(1, 0), customer(1, 1, city="Oberá")])
    with pytest.raises(StreamingQueryException, match="batch 1 is not listed"):
        run("customer_moves")
    register_batches(folder, 1)
    history_df = run("customer_moves").read("customer_addresses")
    assert rows(history_df, "version", "city") == [(1, "Posadas"), (2, "Oberá")]


def test_state_partitions_apply_without_changing_session_config(spark, folder, store):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    add_rows(folder, [product(1)])
    STREAMS["products"](str(folder), store, state_partitions=3).awaitTermination()
    state_dir = Path(store.folder.path("_checkpoints/products/state/0"))
    assert len(list(state_dir.glob("[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_stream_with_trigger_interval_keeps_running(folder, store):
    add_rows(folder, [order(1)])
    query = STREAMS["store_sales"](str(folder), store, "100 milliseconds")
    try:
        query.processAllAvailable()
        add_rows(folder, [order(2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store.read("daily_store_sales"), "ticket_count") == [(2,)]


def read_run_statuses(store):
    return rows(store.read(audit.RUN_LOG_TABLE), "batch_no", "estado")


@pytest.mark.slow
def test_warehouse_matches_batch_load_in_any_arrival_order(
    spark, run, folder, dirty_rows, dirty_dir
):
    add_file(folder, NAME_DICTIONARY, NAME_ENTRIES)
    register_batches(folder, *range(dirty.BATCHES))
    late_rows = [row for row in dirty_rows[-200:] if row.values["batch_no"] >= 4]
    early_rows = [row for row in dirty_rows if row not in late_rows]
    for run_index, chunk in enumerate(
        [early_rows[0::3], early_rows[1::3], early_rows[2::3], late_rows]
    ):
        add_rows(folder, chunk + early_rows[:50])
        store = run("warehouse")
        if run_index == 1:
            delete_last_commit(store, "warehouse")

    batch_store = TableStore.temporary(spark)
    catch_up(batch_store, Staging.from_folder(spark, dirty_dir))
    for name in batch_store.tables:
        actual, expected = (
            rows(reader.read(name).drop("id_log")) for reader in (store, batch_store)
        )
        assert actual == expected, name

    logs = [
        rows(store.read(name))
        for name in (audit.RUN_LOG_TABLE, warehouse.WITHDRAWN_RUNS)
    ]
    add_rows(folder, dirty_rows)
    register_batches(folder, *range(dirty.BATCHES))
    store = run("warehouse")
    assert [
        rows(store.read(name))
        for name in (audit.RUN_LOG_TABLE, warehouse.WITHDRAWN_RUNS)
    ] == logs


@pytest.mark.slow
@pytest.mark.parametrize(
    "cleared", [False, True], ids=["earlier states kept", "cleared"]
)
def test_late_registered_batch_is_backfilled_in_order(run, folder, cleared):
    add_rows(
        folder,
        [product(1, batch_no, list_price=str(batch_no)) for batch_no in range(3)],
    )
    register_batches(folder, 2)
    assert LoadProgress.of(run("warehouse")).loaded is None
    register_batches(folder, 0)
    store = run("warehouse")
    assert read_run_statuses(store) == [(0, "EXITO"), (2, "EXITO")]
    for unused_folder in store.unused_folders() if cleared else ():
        shutil.rmtree(unused_folder)

    register_batches(folder, 1)
    store = run("warehouse")
    versions = rows(
        store.read("dim_producto"), "sk_producto", "version", "precio_lista"
    )
    assert versions == [(-1, 0, 0), (1, 1, 0), (2, 2, 1), (3, 3, 2)]
    assert read_run_statuses(store) == [(batch_no, "EXITO") for batch_no in range(3)]
    assert rows(store.read(warehouse.WITHDRAWN_RUNS), "batch_no") == [
        (0,)
    ] * cleared + [(2,)]


@pytest.mark.slow
def test_batches_loaded_before_stream_are_not_reprocessed(
    spark, run, folder, store, caplog
):
    catch_up(store, make_staging(spark, product(1)))
    add_rows(folder, [product(2, 0), product(3, 1)])
    register_batches(folder, 0, 1)
    assert rows(run("warehouse").read("dict_productos"), "source_id") == [(1,), (3,)]
    assert "batches before 1 were loaded without this stream" in caplog.text
