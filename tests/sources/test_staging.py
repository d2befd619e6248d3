from tests.support.deliveries import (
    add_rows,
    register_batches,
    order,
    run_ts,
    make_staging,
)
from tests.support.results import final_plan, rows
from tillhouse import Staging
from tillhouse.sources.entities import ORDERS, STORES


def test_invalid_correction_drops_row_or_falls_back_to_latest_valid(spark):
    staging = make_staging(
        spark, order(1), order(1), order(1, 1, net_amount="-1"), order(2, 1)
    )
    columns = ("order_id", "batch_no")
    assert rows(staging.valid(ORDERS), *columns) == [(1, 0), (2, 1)]
    assert rows(staging.latest_if_valid(ORDERS), *columns) == [(2, 1)]
    assert rows(staging.latest_valid(ORDERS), *columns) == [(1, 0), (2, 1)]


def test_run_timestamps_use_local_time(spark):
    staging = make_staging(spark, order(1), order(1, 2))
    actual = rows(staging.raw(ORDERS), staging.run_ts, staging.run_date)
    assert actual == [
        (run_ts(batch_no), run_ts(batch_no).date()) for batch_no in (0, 2)
    ]


def test_missing_entity_is_empty(spark):
    staging = make_staging(spark, order(1)).initial()
    assert STORES in staging.absent
    assert rows(staging.valid(STORES)) == []


def test_batch_filter_and_projection_are_pushed_down(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    add_rows(tmp_path, [order(1), order(2, 1)])
    register_batches(tmp_path, 0, 1)
    incremental = Staging.from_folder(spark, str(tmp_path)).later()
    plan = final_plan(incremental.valid(ORDERS).select("order_id"))
    assert [batch.batch_no for batch in incremental.batches] == [1]
    assert "GreaterThanOrEqual(batch_no,1)" in plan
    assert (
        "struct<order_id:bigint,batch_no:bigint,order_date:string,net_amount:string>"
        in plan
    )


def test_missing_name_dictionary_falls_back_to_built_in_names(spark, tmp_path):
    entries = rows(Staging.from_folder(spark, str(tmp_path)).name_dictionary)
    assert [gender for *_, gender in entries] == ["Masculino"] * 79 + ["Femenino"] * 78
