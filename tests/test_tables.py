"""Tests that table commits are atomic and scratch storage uses the configured checkpoint directory."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.compare import values
from tests.conditions import stopped_before_commit
from walletlake.runtime import (
    map_concurrently,
    is_plain_scan,
    materialize,
    ensure_materialized,
    create_scratch_folder,
    scratch_scope,
    create_small_dataframe,
)
from walletlake.sources.tables import Table


@pytest.fixture
def rows(spark):
    return lambda *data: create_small_dataframe(
        spark, data, "id int, value int, part string"
    ).coalesce(1)


@pytest.fixture
def table(lake, rows) -> Table:
    partitioned_table = Table(lake.root / "a table", ["part"])
    partitioned_table.replace(rows((1, 10, "a"), (2, 20, "b"), (3, 30, None)), "first")
    return partitioned_table


def test_reading_missing_table_raises(lake):
    with pytest.raises(FileNotFoundError):
        Table(lake.root / "nothing").read()


def test_self_overwrite_preserves_snapshot_for_existing_readers(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 1"))
    assert values(table.read(), "id") == [2, 3]
    assert values(snapshot_df, "id") == [1, 2, 3]
    assert table.labels() == []
    assert len(table.unused_folders()) == 1


def test_uncommitted_rows_and_label_are_not_visible(table, rows):
    with stopped_before_commit(table.folder):
        table.append(rows((4, 40, "a")), "second")
    assert (values(table.read(), "id"), table.labels()) == ([1, 2, 3], ["first"])
    table.append(rows((4, 40, "a")), "second")
    assert (values(table.read(["a"]), "id"), table.labels()) == (
        [1, 4],
        ["first", "second"],
    )


def test_replace_partitions_clears_targets_with_no_new_rows(table, rows):
    table.replace_partitions(rows((4, 40, "a")), ["a", None])
    assert values(table.read(), "id") == [2, 4]
    assert table.read([None]).isEmpty()


def test_merge_does_not_rewrite_unaffected_partitions(table, rows):
    unaffected_files = table.read(["b"]).inputFiles()

    def sum_by_id(df):
        return df.groupBy("id").agg(
            F.sum("value").cast("int").alias("value"), F.max("part").alias("part")
        )

    table.merge(rows((1, 5, "c"), (3, 5, "c"), (9, 5, "c")), ["id"], sum_by_id)
    expected = [(1, 15, "c"), (2, 20, "b"), (3, 35, "c"), (9, 5, "c")]
    assert values(table.read(), "id", "value", "part") == expected
    assert table.read(["b"]).inputFiles() == unaffected_files


def test_repartitioning_preserves_rows_and_labels(table):
    table_by_id = Table(table.folder, ["id"])
    for _ in range(2):
        table_by_id.lay_out()
    assert (table_by_id.version(), table_by_id.labels()) == (2, ["first"])
    assert values(table_by_id.read([2, 3]), "id", "value", "part") == [
        (2, 20, "b"),
        (3, 30, None),
    ]


def test_stale_draft_cannot_overwrite_concurrent_commit(table, rows):
    draft = table.draft(rows((4, 40, "a")))
    table.append(rows((5, 50, "a")))
    with pytest.raises(FileExistsError):
        draft.publish()
    assert values(table.read(), "id") == [1, 2, 3, 5]


def test_published_file_cannot_be_overwritten(lake):
    lake.root.publish_text("marker", "first")
    with pytest.raises(FileExistsError):
        lake.root.publish_text("marker", "second")
    assert lake.root.read_text("marker") == "first"


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(urlparse(uri).path).is_relative_to(tmp_path) for uri in files
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def write_scratch_file(num_rows: int) -> Path:
        return Path(urlparse(materialize(spark.range(num_rows)).inputFiles()[0]).path)

    unscoped_file = write_scratch_file(1)
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(1),
            *map_concurrently(spark, write_scratch_file, [2, 3]),
        ]
        assert all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert unscoped_file.exists() and write_scratch_file(1).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)


def test_ensure_materialized_skips_only_plain_scans(table):
    df = table.read().filter("id > 1").select("part")
    assert ensure_materialized(df) is df
    for expensive_df in (
        df.distinct(),
        df.groupBy("part").count(),
        df.join(df, "part"),
        df.sort("part"),
    ):
        assert not is_plain_scan(expensive_df)
    assert is_plain_scan(ensure_materialized(df.distinct()))
