"""Integration tests for persisted warehouse loads on dirty batches."""

import shutil
from dataclasses import fields

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from tests.support import by_hand, dirty
from tests.support.deliveries import (
    SourceRow,
    customer,
    line,
    order,
    product,
    run_ts,
    shop,
    make_staging,
)
from tests.support.results import assert_columns, final_plan, rows
from tillhouse import (
    LoadOptions,
    Staging,
    TableStore,
    catch_up,
    create_warehouse,
    incremental_load,
    initial_load,
    repair_unknown_members,
)
from tillhouse.plans.cleaning.quarantine import (
    AMBIGUOUS_LINE,
    CLEAN_REJECTS_TABLE,
    CONSTRAINT_REJECTS_TABLE,
    REJECT_HISTORY_TABLE,
)
from tillhouse.plans.cleaning.queries import orphan_quarantine, rejected_records
from tillhouse.plans.dimensions import queries as dimensions
from tillhouse.plans.facts.changelog import CHANGELOG_TABLE
from tillhouse.plans.facts.queries import cdc_absent_tickets, cdc_changelog
from tillhouse.plans.warehouse import audit, incremental, integrity, queries, star
from tillhouse.plans.warehouse.progress import LoadPreconditionError
from tillhouse.plans.warehouse.schema import FACT, REPAIR_CONFLICTS, STAR_TABLES
from tillhouse.storage.blocks import BlockPartitioning

pytestmark = pytest.mark.slow

DICTIONARIES = ("dict_clientes", "dict_productos")
PERSISTENT_TABLES = (
    *STAR_TABLES,
    *DICTIONARIES,
    CHANGELOG_TABLE,
    CLEAN_REJECTS_TABLE,
    REJECT_HISTORY_TABLE,
)


def snapshot_tables(store, table_names=PERSISTENT_TABLES):
    return {name: rows(store.read(name)) for name in table_names}


@pytest.fixture(scope="module")
def staging(spark, dirty_dir):
    return Staging.from_folder(spark, dirty_dir)


@pytest.fixture(scope="module")
def loaded(spark, staging, tmp_path_factory):
    """Return a shared warehouse with all batches loaded. Tests that write must use `copy`."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    catch_up(store, staging)
    assert store.revision == 3, "the later batches should take one pass"
    return store


@pytest.fixture
def copy(spark, loaded, tmp_path):
    return TableStore(
        spark, str(shutil.copytree(loaded.folder.location, tmp_path / "copy"))
    )


def test_star_schema_matches_row_by_row_reference(loaded, dirty_rows):
    expected = by_hand.ReferenceWarehouse(dirty_rows, dirty.BATCHES)
    assert rows(star.sales_by_version(loaded)) == expected.sales_by_version()
    assert {action for _, action in expected.actions} == set(audit.ACTION_COUNTS)
    assert rows(loaded.read(audit.RUN_LOG_TABLE), "batch_no", *audit.ACTION_COUNTS) == [
        (
            batch_no,
            *(expected.actions[batch_no, action] for action in audit.ACTION_COUNTS),
        )
        for batch_no in range(dirty.BATCHES)
    ]


@pytest.mark.parametrize(
    ("table", "query"),
    [
        ("dim_tiempo", dimensions.dim_calendar_extended),
        ("dim_cliente", dimensions.scd2_customer),
        ("dim_producto", dimensions.scd2_product),
        ("dim_sucursal", dimensions.scd2_store),
        (CHANGELOG_TABLE, cdc_changelog),
        (REJECT_HISTORY_TABLE, rejected_records),
    ],
)
def test_stored_tables_equal_those_derived_from_staging(
    spark, loaded, dirty_dir, table, query
):
    expected_df = query(spark, dirty_dir)
    assert rows(loaded.read(table), *expected_df.columns) == rows(expected_df)


def test_id_dictionaries_and_quarantined_rows_are_persisted(spark, loaded, dirty_dir):
    entries = [
        (name, *entry) for name in DICTIONARIES for entry in rows(loaded.read(name))
    ]
    assert entries == rows(dimensions.id_dictionary_sync(spark, dirty_dir))
    quarantined_df = loaded.read(CLEAN_REJECTS_TABLE)
    is_ambiguous = col("razon_rechazo") == AMBIGUOUS_LINE
    assert rows(quarantined_df.filter(~is_ambiguous)) == rows(
        orphan_quarantine(spark, dirty_dir)
    )
    (logged_count,) = loaded.read(audit.RUN_LOG_TABLE).agg(F.sum("ambiguous")).first()
    assert quarantined_df.filter(is_ambiguous).count() == logged_count


def test_retrying_failed_load_in_smaller_passes_produces_same_tables(
    spark, staging, loaded, store
):
    def fail(_store):
        raise OSError("x" * 5000)

    initial_load(store, staging)
    initial_fact = rows(store.read(FACT))
    with pytest.raises(OSError):
        incremental_load(store, staging, batches_per_pass=3, before_sales=fail)
    store = TableStore(spark, store.folder.location)
    assert rows(store.read(FACT)) == initial_fact
    failures = rows(
        audit.read_incremental_runs(store), "batch_no", "estado", length("mensaje")
    )
    assert failures == [(1, "ERROR", 4000)]

    incremental_load(store, staging, batches_per_pass=2)
    tables_to_compare = set(loaded.tables) - {audit.RUN_LOG_TABLE}
    assert snapshot_tables(store, tables_to_compare) == snapshot_tables(
        loaded, tables_to_compare
    )
    assert rows(store.read(audit.RUN_LOG_TABLE), "id_log") == [
        (n,) for n in range(1, 8)
    ]


def test_per_batch_load_matches_single_pass_load(staging, loaded, store):
    initial_load(store, staging)
    incremental_load(store, staging, batches_per_pass=1)
    assert snapshot_tables(store, store.tables) == snapshot_tables(
        loaded, loaded.tables
    )


def test_each_run_logs_new_and_absent_ticket_counts(spark, loaded, dirty_dir):
    columns = ("batch_no", *audit.TICKET_COUNTS)
    expected = rows(cdc_absent_tickets(spark, dirty_dir), *columns)
    assert rows(audit.read_incremental_runs(loaded), *columns) == expected


def test_incremental_load_reads_and_rewrites_only_affected_partitions(
    spark, store, monkeypatch
):
    def make_sale(ticket, batch_no, net_amount):
        return [
            order(ticket, batch_no),
            line(ticket, batch_no, order_id=ticket, net_amount=net_amount),
        ]

    def get_files(*table_names):
        return {file for name in table_names for file in store.read(name).inputFiles()}

    def get_partitions(paths):
        return sorted(path.split("/")[-2] for path in paths if f"/{FACT}/" in path)

    def materialize_spy(df, materialize=incremental.materialize):
        scanned_files.extend(df.inputFiles())
        return materialize(df)

    old_id, middle_id, recent_id = (
        1 + block * BlockPartitioning("").width for block in range(3)
    )
    initial_rows = [customer(1), product(1), shop(1)]
    initial_rows += [
        row
        for ticket in (old_id, middle_id, recent_id)
        for row in make_sale(ticket, 0, "10")
    ]
    staging = make_staging(
        spark, *make_sale(old_id, 1, "7"), *make_sale(recent_id, 1, "8")
    )
    initial_load(store, make_staging(spark, *initial_rows))
    master_tables = [*DICTIONARIES, "dim_cliente", "dim_producto", "dim_sucursal"]
    fact_files_before = get_files(FACT)
    master_files_before = get_files(*master_tables)
    scanned_files = []
    monkeypatch.setattr(incremental, "materialize", materialize_spy)
    incremental_load(store, staging)

    assert (
        get_partitions(scanned_files)
        == get_partitions(fact_files_before - get_files(FACT))
        == ["block=0", "block=2"]
    )
    assert get_files(*master_tables) == master_files_before
    amounts = rows(store.read(FACT), "nro_ticket", "monto_neto")
    assert amounts == [(old_id, 7), (middle_id, 10), (recent_id, 8)]
    assert "Join" not in final_plan(store.read(FACT))


def test_load_options_persist_across_runs_and_constraints_are_enforced(
    spark, staging, store
):
    options = LoadOptions(**{option.name: True for option in fields(LoadOptions)})
    single_pass_store = TableStore.temporary(spark)
    early_batches = staging.between(0, 3)
    catch_up(single_pass_store, early_batches, options)
    initial_load(store, early_batches, options)
    incremental_load(store, early_batches, batches_per_pass=2)
    assert snapshot_tables(store, store.tables) == snapshot_tables(
        single_pass_store, single_pass_store.tables
    )
    assert rows(integrity.check_constraints(store).filter("violations > 0")) == []


def test_quarantined_rows_list_all_violated_constraints(spark, store):
    source_rows = [product(1, sku="much too long", brand=None), order(1), line(1)]
    source_rows += [line(2, quantity="99999999.5", unit_price="1000")]
    initial_load(
        store, make_staging(spark, *source_rows), LoadOptions(enforce_constraints=True)
    )
    rejected_df = store.read(CONSTRAINT_REJECTS_TABLE)
    assert rows(rejected_df, "table_name", "source_id", "error_reason") == [
        ("dim_producto", 1, "id_producto_bk LENGTH | marca_nombre NOT_NULL"),
        (FACT, 2, "cantidad_vendida RANGE | monto_bruto RANGE"),
    ]
    assert '"sku":"much too long"' in rows(rejected_df, "table_name", "raw_data")[0][1]
    assert rows(store.read(FACT), "order_detail_id", "sk_producto") == [(1, -1)]


def test_unknown_member_repair_is_logged_and_idempotent(loaded, copy):
    first_repair = repair_unknown_members(copy, run_ts(10))
    repaired_snapshot = snapshot_tables(copy)
    assert (
        first_repair.updated > 0
        and first_repair.ambiguous == copy.read(REPAIR_CONFLICTS).count()
    )
    assert (
        copy.read(CHANGELOG_TABLE).count()
        == loaded.read(CHANGELOG_TABLE).count() + first_repair.updated
    )
    unchanged_columns = ("sk_venta", "monto_neto", "row_hash")
    assert rows(copy.read(FACT), *unchanged_columns) == rows(
        loaded.read(FACT), *unchanged_columns
    )
    assert rows(integrity.check_invariants(copy).filter("violations > 0")) == []

    second_repair = repair_unknown_members(copy, run_ts(11))
    assert (second_repair.updated, second_repair.ambiguous) == (
        0,
        first_repair.ambiguous,
    )
    assert snapshot_tables(copy) == repaired_snapshot


def test_loaded_batches_are_skipped(staging, copy):
    assert catch_up(copy, staging) == []


def test_redelivered_batch_leaves_star_schema_unchanged(
    spark, loaded, copy, dirty_rows
):
    redelivered_rows = [
        SourceRow(entity, values | {"batch_no": dirty.BATCHES})
        for entity, values in dirty_rows
        if values["batch_no"] == dirty.BATCHES - 1
    ]
    (result,) = incremental_load(copy, make_staging(spark, *redelivered_rows))
    assert (result.inserted, result.updated) == (0, 0) and result.unchanged > 0
    assert snapshot_tables(copy, STAR_TABLES) == snapshot_tables(loaded, STAR_TABLES)


def test_initial_load_rebuilds_star_schema_and_preserves_logs(
    staging, loaded, copy, store
):
    initial_load(copy, staging)
    initial_load(store, staging)
    rebuilt_tables = [name for name in PERSISTENT_TABLES if name != CHANGELOG_TABLE]
    assert snapshot_tables(copy, rebuilt_tables) == snapshot_tables(
        store, rebuilt_tables
    )
    assert rows(copy.read(CHANGELOG_TABLE)) == rows(loaded.read(CHANGELOG_TABLE))
    assert copy.read(audit.RUN_LOG_TABLE).count() == dirty.BATCHES + 1
    assert rows(star.compute_cumulative_totals(copy)) == rows(
        star.compute_cumulative_totals(store)
    )


def test_failed_initial_load_preserves_existing_star_schema(
    staging, loaded, copy, monkeypatch
):
    def fail(*_args):
        raise OSError("the disk is full")

    monkeypatch.setattr(star, "insert_sales", fail)
    with pytest.raises(OSError):
        initial_load(copy, staging)
    assert snapshot_tables(copy) == snapshot_tables(loaded)
    assert (
        rows(copy.read(audit.RUN_LOG_TABLE), "id_log", "mensaje")[-1][1]
        == "OSError: the disk is full"
    )


def test_incremental_load_raises_after_warehouse_reset(staging, copy):
    create_warehouse(copy)
    with pytest.raises(LoadPreconditionError, match="initial load"):
        incremental_load(copy, staging)


def test_invariants_hold_after_dirty_loads(spark, dirty_dir):
    result_df = queries.warehouse_invariant_check(spark, dirty_dir)
    assert_columns(result_df, "warehouse_invariant_check")
    checks = rows(result_df)
    assert all(checked > 0 and violations == 0 for *_, checked, violations in checks)
    assert len({table for table, *_ in checks}) == 7


def test_invariant_checks_detect_corrupted_tables(copy):
    copy.write(FACT, copy.read(FACT).withColumn("monto_neto", col("monto_neto") + 1))
    copy.write("dim_producto", copy.read("dim_producto").filter("version <> 2"))
    copy.write(
        CHANGELOG_TABLE,
        copy.read(CHANGELOG_TABLE).withColumn("tipo_cambio", lit("MERGE")),
    )
    failed_checks = rows(integrity.check_invariants(copy).filter("violations > 0"))
    assert {check[:2] for check in failed_checks} >= {
        ("dim_producto", "fecha_fin"),
        ("dim_producto", "version"),
        (FACT, "row_hash"),
        (CHANGELOG_TABLE, "tipo_cambio"),
    }
