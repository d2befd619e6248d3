from tests.support.deliveries import line, order, make_staging
from tests.support.results import rows
from tillhouse.functions.measures import row_hash
from tillhouse.plans.facts import changes, replay
from tillhouse.plans.facts.rows import MEASURES


def test_incoming_row_hashes_are_computed_after_matching(spark):
    source_rows = (order(1, 0), line(1, 0), order(1, 1), line(1, 1, net_amount="7"))
    classified_df = replay.classify_all_batches(make_staging(spark, *source_rows))
    materialized_df = spark.read.schema("row_hash string").parquet(
        *classified_df.inputFiles()
    )
    assert set(rows(materialized_df)) == {(None,)}
    updated_df = changes.apply_updates(classified_df)
    ((net_amount, actual_hash, expected_hash),) = rows(
        updated_df, "monto_neto", "row_hash", row_hash(*MEASURES)
    )
    assert (net_amount, actual_hash) == (7, expected_hash)
