"""Tests for reading and loading folders of CSV files. All malformed records are synthetic."""

import csv
import gzip
import io
import random
import tracemalloc
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firstlook.jobs import loading
from firstlook.sources import csv_chunks
from firstlook.sources.archive import unpack
from firstlook.sources.csv_chunks import read_archive_chunks, folder_chunks
from firstlook.sources.csv_scan import STRICT_FORMAT, scan_csv
from firstlook.sources.csv_validation import (
    IS_REJECTED,
    checked_records,
    get_valid_records,
    get_validation_results,
)
from firstlook.sources.schemas import LISTING_FILES, Layout
from firstlook.storage.files import Folder, TaskFolder
from firstlook.storage.output import Output
from tests.support import csv_rules, made_up
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

NOTES_LAYOUT = Layout({"id": "bigint", "a": "string", "b": "string"}, required=("id",))


@pytest.fixture(params=["small files", "files cut in a task", "files read by lines"])
def reading(request, monkeypatch, setting) -> None:
    """Exercise each read path, lowering size thresholds so small files are treated as large."""
    if request.param == "files cut in a task":
        monkeypatch.setattr(csv_chunks, "CHUNK_BYTES", 20)
    if request.param == "files read by lines":
        monkeypatch.setattr(csv_chunks, "WHOLE_FILE_BYTES", 20)
        monkeypatch.setattr(csv_chunks, "CHUNK_BYTES", 12)
        setting("spark.sql.files.maxPartitionBytes", "301")


def test_round_trip_preserves_arbitrary_text(spark, table, tmp_path, reading):
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "é",
        "\U0001f3e0",
        "x" * 9,
    ]
    rows = [
        (i, *("".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in "ab"))
        for i in range(150)
    ]
    rows.append((150, "a field longer than a block\n" * 30, "end"))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([NOTES_LAYOUT.columns, *rows])
    folder = made_up.write_files(tmp_path, {"notes.csv": buffer.getvalue()})
    archive_df = table(
        "file_name string, content string", [("notes.csv", buffer.getvalue())]
    )
    for chunks in (folder_chunks(spark, folder), read_archive_chunks(archive_df)):
        assert_same_rows(
            get_valid_records(chunks, NOTES_LAYOUT),
            [("notes.csv", row[0], *row) for row in rows],
        )


def test_load_reconciles_record_counts_and_is_idempotent(spark, tmp_path, reading):
    folder = made_up.write_files(tmp_path / "in", made_up.LISTING_FILES)
    valid = csv_rules.get_valid_rows(made_up.LISTING_FILES, LISTING_FILES)
    rejected = csv_rules.get_rejected_rows(made_up.LISTING_FILES, LISTING_FILES)
    for _ in range(2):
        loading.load_listings(spark, folder, str(tmp_path / "out"))
    output = Output(spark, str(tmp_path / "out"))
    assert_same_rows(output.read("listings"), [row.values() for row in valid])
    assert_same_rows(output.read("rejected"), rejected)
    assert output.notes["records"] == {
        "total": len(valid + rejected),
        "good": len(valid),
        "bad": len(rejected),
    }


def test_archive_yields_same_rejected_records_as_folder(table, reading):
    archive_df = table(
        "file_name string, content string", list(made_up.LISTING_FILES.items())
    )
    rejected_df = get_validation_results(
        read_archive_chunks(archive_df), LISTING_FILES
    ).where(IS_REJECTED)
    assert_same_rows(
        rejected_df, csv_rules.get_rejected_rows(made_up.LISTING_FILES, LISTING_FILES)
    )


def test_load_publishes_nothing_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    def validate_and_drop_record(*args):
        return checked_records(*args).where("NOT id <=> 2")

    monkeypatch.setattr(loading, "checked_records", validate_and_drop_record)
    folder = made_up.write_files(tmp_path / "in", made_up.LISTING_FILES)
    with pytest.raises(loading.RowCountMismatchError):
        loading.load_listings(spark, folder, str(tmp_path / "out"))
    assert Output(spark, str(tmp_path / "out")).names == []


def test_date_filter_on_loaded_panel_prunes_partitions(spark, tmp_path):
    folder = made_up.write_files(tmp_path / "in", made_up.EPIDEMIC_FILES)
    panel_df = loading.load_epidemic(spark, folder, str(tmp_path / "out")).read("panel")
    filtered_df = panel_df.where("date = DATE '2020-03-18'")
    assert "PartitionFilters: [isnotnull(date" in get_physical_plan(filtered_df)
    assert collect_rows(filtered_df.select("location", "new_deaths")) == [
        ("Île, d'Or", 2)
    ]


def write_plain_and_gzipped(folder: Path, text: str) -> str:
    (folder / "a.csv").write_bytes(text.encode())
    (folder / "b.csv.gz").write_bytes(gzip.compress(text.encode()))
    return str(folder)


def test_unmatched_quotes_are_parsed_as_literals_without_record_loss(
    spark, tmp_path, reading
):
    multiline_records = '2,"fine,\nreally",ok\n' * 40
    text = (
        f'id,a,b\n1,5" tall,ok\n{multiline_records}3,ok,"never closed\n'
        + "4,a,b\n" * 99
    )
    rows = [
        (1, '5" tall', "ok"),
        *[(2, "fine,\nreally", "ok")] * 40,
        (3, "ok", '"never closed'),
    ]
    rows += [(4, "a", "b")] * 99
    assert_same_rows(
        get_valid_records(
            folder_chunks(spark, write_plain_and_gzipped(tmp_path, text)), NOTES_LAYOUT
        ),
        [
            (name, i, *row)
            for name in ("a.csv", "b.csv.gz")
            for i, row in enumerate(rows)
        ],
    )


def test_validation_of_arbitrary_quoting_is_independent_of_chunk_size(
    spark, table, tmp_path, reading
):
    rng = random.Random(1)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", "1", "text"]
    files = {
        f"{n}.csv": "id,a,b\n" + "".join(rng.choices(tokens, k=8 * n))
        for n in range(40)
    }
    whole_file_chunks = table(
        "file_name string, content string", list(files.items())
    ).selectExpr("file_name", "0L AS first_record_no", "binary(content) AS content")
    chunks = folder_chunks(spark, made_up.write_files(tmp_path, files))
    assert_same_rows(
        checked_records(chunks, NOTES_LAYOUT),
        collect_rows(checked_records(whole_file_chunks, NOTES_LAYOUT)),
    )


def test_split_multiline_records_are_reassembled_alongside_single_line_records(
    spark, tmp_path, monkeypatch, setting
):
    monkeypatch.setattr(csv_chunks, "WHOLE_FILE_BYTES", 2000)
    setting("spark.sql.files.openCostInBytes", "1")
    multiline_record = '2,"' + "\n" * 99 + '"\n'
    files = {
        "flat.csv": "id,a\n" + "1,x\n" * 600,
        "tall.csv": "id,a\n" + multiline_record * 50,
    }
    valid_df = get_valid_records(
        folder_chunks(spark, made_up.write_files(tmp_path, files)), NOTES_LAYOUT
    )
    assert_same_rows(valid_df.groupBy("a").count(), [("x", 600), ("\n" * 99, 50)])


def test_large_file_content_is_not_shuffled(spark, tmp_path, monkeypatch, setting):
    monkeypatch.setattr(csv_chunks, "WHOLE_FILE_BYTES", 200)
    monkeypatch.setattr(csv_chunks, "_BYTES_PER_TASK", (10, 100))
    setting("spark.sql.files.maxPartitionBytes", "301")
    folder = write_plain_and_gzipped(tmp_path, "id,a,b\n" + '1,"x",y\n' * 200)
    valid_df = get_valid_records(folder_chunks(spark, folder), NOTES_LAYOUT)
    assert valid_df.count() == 400 and "Exchange" not in get_physical_plan(valid_df)


@pytest.mark.parametrize(
    "field", ["x" * 1000, f'"{"x" * 990}\n,"'], ids=["plain", "two lines"]
)
def test_tasks_do_not_buffer_entire_partition_of_large_file(
    spark, tmp_path, monkeypatch, setting, field
):
    partition_bytes, n_records = 8_000_000, 20_000
    dataframe_class = type(spark.range(0))
    map_in_arrow = dataframe_class.mapInArrow

    def map_with_memory_limit(df, function, schema):
        def run_with_memory_check(batches):
            # PyArrow imports pandas on first use; trigger that now to keep it out of the measurement.
            pa.array([0])
            tracemalloc.start()
            try:
                yield from function(batches)
                _, peak = tracemalloc.get_traced_memory()
            finally:
                tracemalloc.stop()
            if peak > partition_bytes / 2:
                raise MemoryError(f"a task held {peak} bytes")

        return map_in_arrow(df, run_with_memory_check, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", map_with_memory_limit)
    monkeypatch.setattr(csv_chunks, "WHOLE_FILE_BYTES", partition_bytes)
    setting("spark.sql.files.maxPartitionBytes", str(partition_bytes))
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "101")
    text = "id,a\n" + "".join(f"{i},{field}\n" for i in range(n_records))
    chunks = folder_chunks(spark, write_plain_and_gzipped(tmp_path, text))
    monkeypatch.undo()
    grouped = get_valid_records(chunks, NOTES_LAYOUT).groupBy(
        "file_name", F.expr("id = record_no"), "a"
    )
    expected = [
        (name, True, field.strip('"'), n_records) for name in ("a.csv", "b.csv.gz")
    ]
    assert_same_rows(grouped.count(), expected)


@pytest.mark.parametrize("lines_at_once", ["1", "3"])
def test_records_are_independent_of_arrow_batch_size(
    spark, tmp_path, monkeypatch, setting, lines_at_once
):
    rng = random.Random(2)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "1", "text"]
    header = '\n\r\n\nid,"an\nother",a\n'
    files = {
        f"{n}.csv": header + "".join(rng.choices(tokens, k=20 * n)) for n in range(20)
    }
    folder = made_up.write_files(tmp_path, files)
    expected = collect_rows(checked_records(folder_chunks(spark, folder), NOTES_LAYOUT))
    monkeypatch.setattr(csv_chunks, "WHOLE_FILE_BYTES", 100)
    setting("spark.sql.files.maxPartitionBytes", "301")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", lines_at_once)
    assert_same_rows(
        checked_records(folder_chunks(spark, folder), NOTES_LAYOUT), expected
    )


def test_validation_allows_extra_columns_and_rejects_missing_required_columns(
    spark, tmp_path
):
    files = {
        "no_id.csv": "a,b\nx,y\n",
        "undeclared.csv": "id,other\n5,anything\nx,anything\n",
    }
    results_df = get_validation_results(
        folder_chunks(spark, made_up.write_files(tmp_path, files)), NOTES_LAYOUT
    )
    assert_same_rows(
        results_df.select("file_name", "record_no", "reason", "column_name"),
        [
            ("no_id.csv", 0, "missing_required", "id"),
            ("undeclared.csv", 0, None, None),
            ("undeclared.csv", 1, "bad_value", "id"),
        ],
    )


def test_non_utf8_file_raises(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes("id,a,b\n1,é,x\n".encode("latin-1"))
    with pytest.raises(Exception, match="latin.csv is not UTF-8"):
        get_valid_records(folder_chunks(spark, str(tmp_path)), NOTES_LAYOUT).collect()


def test_unclosed_quote_invalidates_only_its_own_record(spark, tmp_path, reading):
    folder = write_plain_and_gzipped(tmp_path, 'id,a,b\n1,"x\n' + "2,y,z\n" * 99)
    results_df = get_validation_results(
        folder_chunks(spark, folder), NOTES_LAYOUT
    ).select("record_no", "reason")
    assert_same_rows(
        results_df, [(0, "field_count"), *((n, None) for n in range(1, 100))] * 2
    )


@pytest.mark.parametrize("title", ["plain", "two\nlines"])
def test_scan_reads_standard_csv_without_data_loss(spark, tmp_path, title):
    text = (
        "\N{BOM}id,x,x,file_name,title\r\n"
        f'1234567890123456789,1e-05,+3,99999999999999999999,"{title}, ""a"" \\"\r\n\r\n'
        '1234567890123456788,.5,NULL,"", é \r\n7'
    )
    folder = made_up.write_files(tmp_path, {"one.csv": text})
    scanned_df = scan_csv(spark, folder, origin="source")
    assert ("MapInArrow" in get_physical_plan(scanned_df)) == ("\n" in title)
    assert scanned_df.columns == ["source", "id", "x", "x.1", "file_name", "title"]
    assert collect_rows(scanned_df.drop("source")) == [
        (1234567890123456789, 1e-05, 3, 1e20, f'{title}, "a" \\'),
        (1234567890123456788, 0.5, None, None, " é "),
        (7, None, None, None, None),
    ]
    strict_dtypes = dict(scan_csv(spark, folder, spelling=STRICT_FORMAT).dtypes)
    assert [strict_dtypes[name] for name in ("id", "x", "file_name.1")] == [
        "double",
        "string",
        "double",
    ]


def test_schema_is_inferred_from_all_values_in_all_files(spark, tmp_path):
    folder = made_up.write_files(
        tmp_path, {"one.csv": "n,x,day,text,gaps\n1,2,2020-01-31,3,NA\n4\n"}
    )
    Path(folder, "two.csv.gz").write_bytes(
        gzip.compress(b"n,x,day,text\nnull,0.5,,2020-01-31\n")
    )
    scanned_df = scan_csv(spark, folder).drop("file_name")
    expected_dtypes = {
        "n": "bigint",
        "x": "double",
        "day": "date",
        "text": "string",
        "gaps": "double",
    }
    assert scanned_df.dtypes == list(expected_dtypes.items())
    assert_same_rows(
        scanned_df,
        [
            (1, 2, date(2020, 1, 31), "3", None),
            (4, None, None, None, None),
            (None, 0.5, None, "2020-01-31", None),
        ],
    )


@pytest.mark.parametrize(
    "second",
    [
        "",
        "NA,0.5,,x\r\n",
        '"7","",2020-02-29\n\n',
        "it's,x,día,text\n",
        '1,2,,"two\nlines"\n',
    ],
    ids=["no records", "wider types", "quoted and short", "header again", "line break"],
)
def test_both_readers_infer_same_schema(spark, tmp_path, second):
    header = "it's,x,día,text\n"
    files = {
        "one.csv": f"\N{BYTE ORDER MARK}{header}1,2,2020-01-31,\n",
        "two.csv": header + second,
    }
    folder = made_up.write_files(tmp_path, files)
    scanned_df = scan_csv(spark, folder)
    numbered_df = scan_csv(spark, folder, record_no="no").drop("no")
    assert scanned_df.dtypes == numbered_df.dtypes
    assert_same_rows(scanned_df, collect_rows(numbered_df))


def test_explicit_layout_overrides_schema_inference(spark, tmp_path):
    folder = made_up.write_files(tmp_path, {"one.csv": "b,other,id\n007,x,1\n"})
    assert collect_rows(scan_csv(spark, folder, NOTES_LAYOUT)) == [
        ("one.csv", 1, None, "007")
    ]


@pytest.mark.parametrize("layout", [None, NOTES_LAYOUT])
def test_scan_raises_on_record_with_too_many_fields(spark, tmp_path, layout):
    folder = made_up.write_files(tmp_path, {"long.csv": "a\n1\n2,3\n"})
    with pytest.raises(Exception, match="too many fields in record 1 of long.csv"):
        scan_csv(spark, folder, layout).collect()


def test_unpack_preserves_bytes_and_does_not_overwrite(table, tmp_path):
    archive_df = table(
        "file_name string, content string", list(made_up.LISTING_FILES.items())
    )
    unpack(archive_df, (tmp_path / "new").as_uri())
    unpacked_files = {
        file.name: file.read_bytes().decode() for file in (tmp_path / "new").iterdir()
    }
    assert unpacked_files == made_up.LISTING_FILES
    with pytest.raises(FileExistsError):
        unpack(archive_df, str(tmp_path / "new"))


def test_unpack_escapes_file_names_spark_cannot_read(spark, table, tmp_path, reading):
    names = [
        "../outside.csv",
        "_b.csv",
        ".c",
        "10:00 +%41.csv",
        "text.gz",
        "~escaped~%41",
    ]
    files = [(name, "id,a,b\n1,long enough,to be cut\n") for name in names]
    folder = str(tmp_path / "new")
    unpack(table("file_name string, content string", files), folder)
    assert not (tmp_path / "outside.csv").exists()
    for records in (
        get_valid_records(folder_chunks(spark, folder), NOTES_LAYOUT),
        scan_csv(spark, folder),
    ):
        assert_same_rows(
            records.select("file_name", "id"), [(name, 1) for name in names]
        )


def test_load_reports_files_skipped_by_spark(spark, tmp_path):
    files = dict.fromkeys(["a.csv", "_b.csv", ".c.csv", "_SUCCESS"], "id\n1\n")
    folder = made_up.write_files(tmp_path / "in", files)
    output = loading.load_listings(spark, folder, str(tmp_path / "out"))
    assert output.notes["skipped_files"] == [".c.csv", "_b.csv"]


def test_task_folder_requires_uri_scheme(spark, tmp_path):
    assert Folder(spark, str(tmp_path)).for_tasks().uri == f"file:{tmp_path}"
    with pytest.raises(ValueError, match="names no file system"):
        TaskFolder(str(tmp_path))
