from tests.support.deliveries import line, order, make_staging
from tests.support.results import get_compression_codecs, rows
from tillhouse.frames import empty_frame
from tillhouse.plans.facts import changelog, replay


def test_entries_are_materialized_with_zstd_before_key_assignment(
    spark, store, monkeypatch
):
    def spy_assign_keys(entries_df, *args, assign_keys=changelog.assign_keys, **kwargs):
        codecs.update(get_compression_codecs(entries_df))
        return assign_keys(entries_df, *args, **kwargs)

    codecs = set()
    staging = make_staging(spark, order(1, 1), line(1, 1))
    missing_tickets_df = empty_frame(spark, "batch_no bigint, nro_ticket bigint")
    entries_df = changelog.entries(
        replay.classify_all_batches(staging), missing_tickets_df
    )
    monkeypatch.setattr(changelog, "assign_keys", spy_assign_keys)
    with store.update() as update:
        update.create(changelog.CHANGELOG_TABLE, changelog.SCHEMA)
        stored_df = changelog.append(update, entries_df, staging.run_ts, "job")
    assert rows(stored_df, "id_cambio", "tipo_cambio") == [(1, changelog.INSERT)]
    assert codecs == {"zstd"}
