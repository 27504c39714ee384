"""Table commits are atomic, and intermediate results are written to the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from stockloom.sources import scratch
from stockloom.sources import tables as table_sets
from stockloom.sources.tables import ConcurrentWriteError
from tests.support import rows


def create_labelled_range(spark, start, end, label):
    return spark.range(start, end, numPartitions=1).withColumn("label", lit(label))


def test_uncommitted_writes_are_invisible_and_readers_keep_their_snapshot(
    spark, reopen
):
    writer = reopen()
    writer.append("a", create_labelled_range(spark, 0, 2, "old"))
    writer.marks["seen"] = 1
    assert "a" not in reopen()
    writer.commit()

    reader = reopen()
    writer.replace("a", create_labelled_range(spark, 5, 6, "new"))
    writer.commit()
    assert rows(reader.read("a")) == [(0, "old"), (1, "old")]
    assert (rows(reopen().read("a")), reopen().marks) == ([(5, "new")], {"seen": 1})


def test_second_concurrent_writer_fails_to_commit(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append("a", create_labelled_range(spark, 0, 1, "first"))
    second_writer.append("a", create_labelled_range(spark, 0, 1, "second"))
    first_writer.commit()
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit()
    assert rows(reopen().read("a")) == [(0, "first")]


def test_reopening_finds_latest_committed_version(reopen):
    for version in range(20):
        assert reopen().version == version
        reopen().commit()


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, reopen, monkeypatch):
    monkeypatch.setattr(table_sets, "BATCHES_BEFORE_COMPACTION", 2)
    tables = reopen()
    for start in range(5):
        tables.upsert(
            "a", create_labelled_range(spark, start, start + 2, f"v{start}"), ["id"]
        )
    tables.commit()
    assert rows(reopen().read("a")) == [
        (0, "v0"),
        (1, "v1"),
        (2, "v2"),
        (3, "v3"),
        (4, "v4"),
        (5, "v4"),
    ]
    assert len(tables.folders("a")) <= 3


def test_compaction_merges_small_appends_and_skips_large_ones(
    spark, reopen, monkeypatch
):
    monkeypatch.setattr(table_sets, "BATCHES_BEFORE_COMPACTION", 3)
    monkeypatch.setattr(table_sets, "SMALL_FOLDER_BYTES", 5_000)
    tables = reopen()
    tables.append("a", create_labelled_range(spark, 0, 5_000, "large"))
    [large_folder] = tables.folders("a")
    for start in range(5_000, 5_004):
        tables.append("a", create_labelled_range(spark, start, start + 1, "small"))
    assert rows(tables.read("a"), "id") == [(row_id,) for row_id in range(5_004)]
    assert (tables.folders("a")[0], len(tables.folders("a"))) == (large_folder, 3)


def test_missing_table_error_includes_table_name(reopen):
    with pytest.raises(LookupError, match="no table absent"):
        reopen().read("absent")


def test_materialize_writes_to_session_checkpoint_dir(spark):
    [file_uri] = scratch.materialize(
        create_labelled_range(spark, 0, 1, "x")
    ).inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_DIR_CONF) in file_uri


def test_temporary_scratch_deletes_only_its_own_intermediate_results(spark):
    retained_df = scratch.materialize(create_labelled_range(spark, 0, 1, "kept"))
    with scratch.temporary_scratch(spark):
        [file_uri] = scratch.materialize(
            create_labelled_range(spark, 0, 1, "dropped")
        ).inputFiles()
    assert not Path(file_uri.removeprefix("file://")).exists()
    assert rows(retained_df) == [(0, "kept")]


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.get_checkpoint_dir(cluster_session)
