"""Tests for staging landing files. All malformed files are synthetic."""

import json

from tests.support.results import rows
from tillhouse.frames import literal_frame
from tillhouse.plans.landing import staging
from tillhouse.sources.staging import LANDING_FILES, SCHEMAS


def make_landing_df(spark, *files):
    file_rows = [(file_id, *file) for file_id, file in enumerate(files)]
    return literal_frame(spark, file_rows, SCHEMAS[LANDING_FILES])


def test_staging_preserves_values_and_lineage_and_isolates_malformed_files(
    spark, store
):
    staging.stage_files(
        store, make_landing_df(spark, (9, "f", "orders.csv", "order_id\n1"))
    )
    files_df = make_landing_df(
        spark,
        (1, "i", "stores.csv", "store_id,surface_m2\n x , 1e2\n"),
        (1, "i", "orders.csv", "order_id\n1\n2,3\n"),
        (2, "t", "Stores.csv", "store_id\n1\n"),
    )
    staging.stage_files(store, files_df)
    stores = rows(
        store.read("stg_stores"), "drop_id", "load_type", "store_id", "surface_m2"
    )
    assert stores == [(1, "i", " x ", " 1e2")]
    assert rows(store.read("stg_orders")) == []
    report_df = staging.build_drop_report(files_df, store.read(staging.FILE_LOG_TABLE))
    assert report_df.count() == 20
    assert rows(report_df.filter("status <> 'SKIPPED'")) == [
        (1, "orders", "ERROR", 0, 1, 1),
        (1, "stores", "LOADED", 1, 1, 1),
    ]


def test_testing_drops_persist_only_rejected_records(spark, store):
    files_df = make_landing_df(
        spark,
        (1, "t", "stores.csv", "store_id,surface_m2\n1,5\nx,-2\n"),
        (2, "i", "stores.csv", "store_id,surface_m2\n3,0\n"),
    )
    (reject,) = staging.validate_testing_drops(store, files_df).collect()
    assert (reject.record_no, reject.source_id) == (2, None)
    assert json.loads(reject.raw_data)["store_id"] == "x"
    assert store.tables == [staging.TESTING_REJECTS_TABLE]
