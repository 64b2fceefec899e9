"""Tests for warehouse publishing, table maintenance and scratch tables."""

from pathlib import Path

import pytest

from nightledger.errors import ConcurrentPublishError
from nightledger.operators.frames import create_small_df
from nightledger.session import run_concurrently
from nightledger.storage.scratch import materialize, short_lived_scratch
from nightledger.storage.upkeep import compact, find_superseded_folders
from nightledger.storage.warehouse import Warehouse
from tests.support import collect_as_strings


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory taking row specs: "a1" is value "a" on day 1, and "a" has a null day."""
    return lambda *specs: create_small_df(
        spark,
        [(spec[0], int(spec[1]) if spec[1:] else None) for spec in specs],
        "v string, day int",
    )


def words(df):
    return [value + (day or "") for value, day in collect_as_strings(df)]


def local(uri):
    return Path(uri.removeprefix("file:"))


def test_release_publishes_tables_atomically(spark, warehouse, rows):
    with warehouse.release() as release:
        release.replace("one", rows("a1"))
        release.replace("two", rows("a1"))
        assert words(release.read("one")) == ["a1"]
        assert Warehouse(spark, warehouse.uri).snapshot().tables() == []
    with pytest.raises(ZeroDivisionError), warehouse.release() as release:
        release.replace("one", rows("b1"))
        release.replace("two", rows(str(1 / 0)))
    assert words(warehouse.read("one")) == words(warehouse.read("two")) == ["a1"]


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(warehouse, rows):
    with warehouse.release() as release:
        release.replace("table", rows("a1", "b2"))
    original_df = warehouse.read("table")
    with warehouse.release() as release:
        release.replace("table", release.read("table").where("day = 2"))
    assert (words(original_df), words(warehouse.read("table"))) == (
        ["a1", "b2"],
        ["b2"],
    )
    assert words(warehouse.snapshot(1).read("table")) == ["a1", "b2"]


def test_replace_partitions_overwrites_only_target_partitions(warehouse, rows):
    with warehouse.release() as release:
        release.replace("table", rows("a", "b1", "c2", "d3"), "day")
    unchanged_files = warehouse.snapshot().read("table", [3]).inputFiles()
    with warehouse.release() as release:
        release.replace_partitions("table", rows("x", "y1"), "day", even_if_empty=[2])
    assert words(warehouse.read("table")) == ["d3", "x", "y1"]
    assert warehouse.snapshot().read("table", [3]).inputFiles() == unchanged_files
    with pytest.raises(ValueError, match="not laid out by v"):
        warehouse.draft().replace_partitions("table", rows("z1"), "v")


def test_concurrent_drafts_conflict_only_on_same_table(warehouse, rows):
    first_draft, same_table_draft, other_table_draft = (
        warehouse.draft() for _ in range(3)
    )
    first_draft.append("one", rows("a1"))
    same_table_draft.append("one", rows("b1"))
    other_table_draft.append("two", rows("c1"))
    warehouse.publish(first_draft)
    warehouse.publish(other_table_draft)
    with pytest.raises(ConcurrentPublishError):
        warehouse.publish(same_table_draft)
    assert (words(warehouse.read("one")), words(warehouse.read("two"))) == (
        ["a1"],
        ["c1"],
    )


def test_last_write_wins_when_publishing_with_overrule(warehouse, rows):
    with warehouse.release() as release:
        release.notes["day"] = 2
    drafts = {day: warehouse.draft() for day in (1, 2)}
    for day, draft in drafts.items():
        draft.notes["day"] = day
        draft.replace_partitions("table", rows(f"a{day}"), "day")
        warehouse.publish(draft, overrule=True)
    assert (warehouse.snapshot().notes, words(warehouse.read("table"))) == (
        {"day": 2},
        ["a1", "a2"],
    )


def test_concurrent_publishes_do_not_lose_updates(spark, warehouse):
    def publish(writer_id):
        with Warehouse(spark, warehouse.uri).release() as release:
            release.notes[str(writer_id)] = writer_id

    run_concurrently(
        spark,
        *(lambda writer_id=writer_id: publish(writer_id) for writer_id in range(20)),
    )
    assert sorted(warehouse.snapshot().notes.values()) == list(range(20))


def test_compaction_merges_partition_files_and_supersedes_old_folders(warehouse, rows):
    for batch_df in (rows("a1", "b2", "c"), rows("d1", "e")):
        with warehouse.release() as release:
            release.append("table", batch_df, "day")
    compact(warehouse, "table")
    compacted_df = warehouse.read("table")
    assert (words(compacted_df), len(compacted_df.inputFiles())) == (
        ["a1", "b2", "c", "d1", "e"],
        3,
    )
    assert find_superseded_folders(warehouse, keep=2) == []
    superseded_folders = [
        local(folder) for folder in find_superseded_folders(warehouse, keep=1)
    ]
    assert len(superseded_folders) == 4 and all(
        folder.is_dir() for folder in superseded_folders
    )
    assert not {
        local(file).parent.resolve() for file in compacted_df.inputFiles()
    } & set(superseded_folders)


def test_only_short_lived_scratch_is_removed_on_context_exit(spark, rows):
    long_lived_df = materialize(rows("a1"), "lasting")
    with short_lived_scratch(spark):
        [files] = run_concurrently(
            spark, lambda: materialize(rows("b1"), "passing").inputFiles()
        )
        assert all(local(file).exists() for file in files)
    assert not any(local(file).exists() for file in files)
    assert words(long_lived_df) == ["a1"]


def test_scratch_is_written_to_session_checkpoint_dir(spark, rows):
    checkpoint_dir = local(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        local(file).resolve().is_relative_to(checkpoint_dir)
        for file in materialize(rows("a1"), "x").inputFiles()
    )
