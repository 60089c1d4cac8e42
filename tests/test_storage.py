from pathlib import Path
from unittest.mock import Mock

import pytest

from firstlook.concurrency import run_concurrently
from firstlook.storage import scratch
from firstlook.storage.output import Output, publish
from tests.support.compare import assert_same_rows


def test_rerun_replaces_tables_without_deleting_files(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "not ours.txt").write_text("keep")
    publish(str(tmp_path), numbers=spark.range(3))
    paths_before = set(tmp_path.rglob("*"))
    publish(str(tmp_path), numbers=spark.range(5, 7))
    output = Output(spark, str(tmp_path))
    assert_same_rows(output.read("numbers"), [(5,), (6,)])
    assert paths_before <= set(tmp_path.rglob("*"))
    assert output.superseded_folders() == [
        str(path) for path in tmp_path.glob("00000001-*")
    ]


def test_interrupted_run_publishes_nothing(spark, tmp_path):
    output = publish(str(tmp_path), numbers=spark.range(1))
    with pytest.raises(InterruptedError), output.draft() as draft:
        draft.replace("numbers", spark.range(9))
        draft.notes["done"] = True
        raise InterruptedError
    for reader in (output, Output(spark, str(tmp_path))):
        assert_same_rows(reader.read("numbers"), [(0,)])
        assert reader.notes == {}


def test_output_opens_latest_version(spark, tmp_path):
    for version in range(10):
        output = Output(spark, str(tmp_path))
        assert output.version == output.notes.get("number", 0) == version
        with output.draft() as draft:
            draft.notes["number"] = version + 1


def test_stale_writer_cannot_overwrite_newer_version(spark, tmp_path):
    writer = Output(spark, str(tmp_path))
    stale_writer = Output(spark, str(tmp_path))
    with writer.draft():
        pass
    with pytest.raises(FileExistsError), stale_writer.draft():
        pass


def test_only_listed_partitions_are_overwritten(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with output.draft() as draft:
        draft.replace_parts("numbers", spark.range(6), "id % 3", ["0", "1", "2"])
    unchanged_paths = output.paths("numbers", ["0"])
    with output.draft() as draft:
        draft.replace_parts("numbers", spark.range(7, 8), "id % 3", ["1", "2"])
    assert output.paths("numbers", ["0"]) == unchanged_paths
    assert_same_rows(output.read("numbers"), [(0,), (3,), (7,)])
    assert [Path(path).name for path in output.superseded_folders()] == [
        "_part=1",
        "_part=2",
    ]
    with pytest.raises(KeyError, match="numbers"):
        output.read("letters")


def test_appended_parts_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("firstlook.storage.output.PARTS_TO_MERGE", 3)
    output = Output(spark, str(tmp_path))
    for i in range(10):
        with output.draft() as draft:
            assert_same_rows(draft.append("numbers", spark.range(i, i + 1)), [(i,)])
    assert len(output.paths("numbers")) == 2
    assert_same_rows(output.read("numbers"), [(i,) for i in range(10)])


def test_rows_outside_listed_partitions_raise_error(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not listed"), output.draft() as draft:
        draft.replace_parts("numbers", spark.range(6), "id % 3", ["0", "1"])


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    paths_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = scratch.checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - paths_before
    assert checkpointed_df.count() == 3
    assert scratch.new_scratch_folder(spark, "any").startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(9).count())
        )
    assert finished == [9]
