from pathlib import Path
from random import Random

import pytest

from tests.support.results import get_compression_codecs, final_plan, rows
from tillhouse import TableStore
from tillhouse.frames import literal_frame
from tillhouse.storage.blocks import MAX_BLOCKS, BlockPartitioning

SCHEMA = "id bigint, name string"


def make_df(store, *values):
    return literal_frame(store.spark, values, SCHEMA)


def reopen_store(store):
    return TableStore(store.spark, store.folder.location)


def test_tables_and_metadata_are_committed_atomically(store):
    with store.update() as update:
        update.replace("a", make_df(store, (1, "x")))
        update.create("b", SCHEMA)
        update.remember(step=1)
        assert reopen_store(store).tables == []
    reopened = reopen_store(store)
    assert (rows(reopened.read("a")), rows(reopened.read("b"))) == ([(1, "x")], [])
    assert reopened.recall("step") == 1
    assert reopened.read("b").dtypes == reopened.read("a").dtypes


def test_failed_update_is_not_committed(store):
    store.write("a", make_df(store, (1, "kept")))
    with pytest.raises(OSError), store.update() as update:
        update.replace("a", make_df(store, (2, "lost")))
        update.remember(step=2)
        raise OSError("lost the cluster")
    for reader in (store, reopen_store(store)):
        assert (rows(reader.read("a")), reader.recall("step")) == ([(1, "kept")], None)
    assert len(store.unused_folders()) == 1


def test_overwriting_table_from_itself_preserves_earlier_snapshot(store):
    original_df = store.write("a", make_df(store, (1, "x")))
    store.write("a", original_df.selectExpr("id + 1 AS id", "name"))
    assert (rows(original_df), rows(store.read("a"))) == ([(1, "x")], [(2, "x")])


def test_conflicting_write_is_rejected(store):
    stale_store = reopen_store(store)
    store.write("a", make_df(store, (1, "first")))
    with pytest.raises(FileExistsError):
        stale_store.write("a", make_df(store, (2, "second")))
    assert rows(reopen_store(store).read("a")) == [(1, "first")]


def test_append_conforms_rows_to_declared_schema(store):
    with store.update() as update:
        update.create("a", SCHEMA)
        update.append(
            "a",
            literal_frame(store.spark, [("x", 0, 1)], "name string, age int, id int"),
        )
        update.create("a", SCHEMA, keep_existing=True)
    assert rows(store.read("a")) == [(1, "x")]


@pytest.mark.parametrize(
    "blocks", [None, BlockPartitioning("id", width=3)], ids=["whole", "in blocks"]
)
def test_upserts_match_in_memory_reference(store, blocks):
    rng = Random(6)
    expected_by_id = {}
    ids = [*range(-2, 8), 2 + 3 * MAX_BLOCKS, 2**63 - 1, -(2**63)]
    for step in range(5):
        names = ["a", "b"][: rng.randint(1, 2)]
        upserts = {
            i: [(i, f"{name}{step}") for name in names] for i in rng.sample(ids, 5)
        }
        with store.update() as update:
            update.create("a", SCHEMA, blocks, keep_existing=True)
            update.upsert("a", make_df(store, *sum(upserts.values(), [])), "id")
        expected_by_id |= upserts
    expected_rows = sorted(sum(expected_by_id.values(), []))
    assert rows(reopen_store(store).read("a")) == expected_rows
    filtered_df = store.read("a", ids=store.spark.range(2, 5))
    assert rows(filtered_df) == [row for row in expected_rows if 2 <= row[0] < 5]

    store.compact("a")
    assert rows(store.read("a")) == expected_rows
    assert all(Path(folder).exists() for folder in store.unused_folders())


def test_only_affected_blocks_are_read_rewritten_and_reported_unused(store):
    with store.update() as update:
        update.create("a", SCHEMA, BlockPartitioning("id", width=10))
        update.append(
            "a", make_df(store, (1, "old"), (11, "old"), (21, "old"), (None, "no id"))
        )
    original_files = set(store.read("a").inputFiles())
    (affected_file,) = store.read("a", ids=store.spark.range(11, 13)).inputFiles()
    with store.update() as update:
        update.upsert(
            "a", make_df(store, (11, "changed")), "id", make_df(store, (22, "added"))
        )

    assert original_files - set(store.read("a").inputFiles()) == {affected_file}
    (unused_folder,) = store.unused_folders()
    assert unused_folder.endswith("block=1") and unused_folder in affected_file
    with store.update() as update:
        update.upsert("a", make_df(store), "id")
    names = [name for _, name in rows(store.read("a"))]
    assert names == ["no id", "old", "changed", "old", "added"]
    assert "Join" not in final_plan(store.read("a"))


def test_tables_can_be_restored_to_earlier_revision(store):
    store.write("a", make_df(store, (1, "first")))
    store.write("a", make_df(store, (1, "second")))
    store.write("b", make_df(store, (2, "later")))
    with store.update() as update:
        update.restore(["a", "b"], store.as_of(1))
    assert (store.tables, rows(store.read("a"))) == (["a"], [(1, "first")])


def test_incompatible_store_format_is_rejected(store):
    store.folder.publish_text(
        "_manifests/0000000001.json", '{"revision": 1, "tables": {}}'
    )
    with pytest.raises(ValueError, match="another version"):
        reopen_store(store)


def test_tables_can_be_queried_by_name(store):
    store.write("visitors", make_df(store, (1, "x"), (2, "y")))
    store.create_views()
    assert rows(store.spark.sql("SELECT max(name) FROM visitors")) == [("y",)]


@pytest.mark.parametrize(
    "blocks", [None, BlockPartitioning("id", width=10)], ids=["whole", "in blocks"]
)
def test_point_lookups_and_updates_target_only_matching_ids(store, blocks):
    with store.update() as update:
        update.create("a", SCHEMA, blocks)
        update.append(
            "a", make_df(store, (None, "old"), *((n, "old") for n in [*range(30), 3]))
        )
        update.amend("a", make_df(store, (3, "new"), (25, "new")), "id")
    expected = [(n, "new" if n in (3, 25) else "old") for n in (None, *range(30))]
    assert rows(store.read("a")) == expected
    assert rows(store.pick("a", store.spark.range(3, 99, 20))) == [
        (3, "new"),
        (23, "old"),
    ]
    assert get_compression_codecs(store.read("a")) == {"zstd"}
