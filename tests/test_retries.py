"""Test that results and counts stay correct when tasks fail after processing and are retried."""

from firstlook.jobs import loading
from firstlook.operators.ordering import number_rows
from firstlook.operators.quantiles import exact_quantiles
from firstlook.sources.archive import unpack
from firstlook.sources.csv_chunks import folder_chunks
from firstlook.storage.scratch import checkpoint_and_measure
from tests.support import made_up
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import inject_task_failures


def test_row_numbers_have_no_gaps_or_duplicates(spark):
    df = inject_task_failures(spark.range(0, 300, 1, 2))
    assert_same_rows(number_rows(df, ["id"]), [(i, i) for i in range(300)])


def test_quantiles_and_metrics_count_each_row_once(spark):
    df = inject_task_failures(spark.range(10**10, 10**10 + 101, 1, 2))
    assert collect_rows(exact_quantiles(df, ["id"], [0.5])) == [
        ("id", 0.5, 101, 10**10 + 50)
    ]
    assert checkpoint_and_measure(df, n="count(*)")[1] == {"n": 101}


def test_files_are_unpacked_and_loaded_once(spark, table, tmp_path, monkeypatch):
    archive = table(
        "file_name string, content string", list(made_up.EPIDEMIC_FILES.items())
    )
    unpack(inject_task_failures(archive), str(tmp_path / "in"))
    monkeypatch.setattr(
        loading,
        "folder_chunks",
        lambda *args: inject_task_failures(folder_chunks(*args)),
    )
    output = loading.load_epidemic(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert output.notes["records"] == {"total": 13, "good": 10, "bad": 3}
    assert (output.read("panel").count(), output.read("rejected").count()) == (8, 3)
