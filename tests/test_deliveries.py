"""Tests for per-file validation of source tables, using deliberately corrupted files."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from firmroll.cli import main
from firmroll.errors import SourceError
from firmroll.sources import footers
from firmroll.sources.csv_export import read_export
from firmroll.sources.deliveries import audit_delivery, audit_parts
from firmroll.sources.store import TableStore
from firmroll.sources.tables import (
    audit_table,
    list_files,
    read_files,
    read_table,
    stream_table,
)
from firmroll.streaming.sink import write_batches
from tests.support import assert_same_rows, collect_sorted_tuples, write_tables

ROWS = pa.table(
    {
        "id": [1, 2],
        "main_activity_code_id": [7, None],
        "established_on": pa.nulls(2, pa.date32()),
        "terminated_on": pa.nulls(2, pa.date32()),
        "deleted_at": pa.nulls(2, pa.timestamp("us", "UTC")),
        "source_register": ["trades", None],
        "updated_at": pa.nulls(2, pa.timestamp("us", "UTC")),
    }
)


def cast_columns(**types: pa.DataType) -> pa.Table:
    return ROWS.cast(
        pa.schema([(f.name, types.get(f.name, f.type)) for f in ROWS.schema])
    )


def put(
    base_dir: Path,
    name: str,
    rows: pa.Table = ROWS,
    kept_share: float = 1,
    lost: int = 0,
    **options,
) -> Path:
    path = base_dir / "organizations.parquet" / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, path, **options)
    path.write_bytes(path.read_bytes()[lost : int(path.stat().st_size * kept_share)])
    return path


@pytest.mark.parametrize("n_files", [3, footers.MAX_DIRECT_FILES + 1])
@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        ({"rows": ROWS.drop("terminated_on")}, "lacks the columns terminated_on in"),
        ({"rows": cast_columns(id=pa.string())}, "wrong type for the columns id in"),
        ({"kept_share": 0.5}, "unreadable file"),
        ({"kept_share": 0}, "unreadable file"),
        ({"lost": 1}, "unreadable file"),
        ({"rows": ROWS.append_column("ID", pa.array([3, 4]))}, "unreadable file"),
        (
            {"rows": cast_columns(deleted_at=pa.timestamp("ns"))},
            "type for the columns deleted_at in",
        ),
    ],
)
def test_error_identifies_invalid_file_among_valid_files(
    spark, tmp_path, n_files, damage, complaint
):
    for i in range(n_files):
        put(tmp_path, f"{i:02}", **(damage if i == 1 else {}))
    with pytest.raises(SourceError, match=rf"{complaint} \S+/01\.parquet"):
        read_table(spark, str(tmp_path), "organizations")


def test_compatible_schemas_are_read_without_data_loss(spark, tmp_path):
    downcast_table = cast_columns(id=pa.int32(), updated_at=pa.timestamp("ms"))
    variants = [
        ROWS.select(ROWS.column_names[::-1]).append_column("extra", pa.array("ab")),
        ROWS.rename_columns([name.upper() for name in ROWS.column_names]),
        cast_columns(source_register=pa.dictionary(pa.int32(), pa.string())),
        cast_columns(source_register=pa.large_string()),
        ROWS.set_column(3, "terminated_on", pa.nulls(2)),
        downcast_table,
    ]
    for i, rows in enumerate([*variants, ROWS[:0]]):
        put(tmp_path, f"year={i}/rows", rows)
    actual_df = read_table(spark, str(tmp_path), "organizations")
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        pa.concat_tables([ROWS] * len(variants))
    )


def test_legacy_int96_timestamps_are_accepted(spark, tmp_path):
    put(tmp_path, "rows", use_deprecated_int96_timestamps=True)
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path), "organizations")
    ) == collect_sorted_tuples(ROWS)


@pytest.mark.parametrize(
    "names",
    [
        ["2019/a", "2020/06/b"],
        ["a", "2020/b", "year=2021/c"],
        ["source_register=other/a", "source_register=__HIVE_DEFAULT_PARTITION__/b"],
        ["a1", "a[1]", "{b}", "a*"],
    ],
)
def test_files_are_read_once_regardless_of_directory_layout_or_name(
    spark, tmp_path, names
):
    for name in [*names, "_temporary/unfinished"]:
        put(tmp_path, name)
    expected = collect_sorted_tuples(ROWS) * len(names)
    store = TableStore(spark, f"{tmp_path}/out")
    actual_df = read_table(spark, str(tmp_path), "organizations")
    assert_same_rows(actual_df, expected)
    paths = [file.path for file in list_files(actual_df).collect()]
    assert_same_rows(read_files(spark, "organizations", paths), expected)

    stream_df = stream_table(spark, str(tmp_path), "organizations")
    query = write_batches(
        stream_df,
        store,
        "copy",
        lambda version, batch_df: version.replace("copy", batch_df),
    )
    query.awaitTermination()
    assert_same_rows(store.current().read("copy"), expected)


def test_csv_exports_are_read_recursively(spark, tmp_path):
    for i, name in enumerate(["2019/a", "2020/06/b", "id=9/c"]):
        path = tmp_path / "activity_codes.csv" / f"{name}.csv"
        path.parent.mkdir(parents=True)
        path.write_text(f"id,name\n{i},Trade\n")
    actual_df = read_export(spark, str(tmp_path), "activity_codes")
    assert collect_sorted_tuples(actual_df) == [(i, "Trade") for i in range(3)]


def test_page_checksum_mismatch_fails_read(spark, tmp_path):
    path = put(tmp_path, "rows", compression="none", write_page_checksum=True)
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path), "organizations")
    ) == collect_sorted_tuples(ROWS)
    path.write_bytes(path.read_bytes().replace(b"trades", b"grades", 1))
    with pytest.raises(Py4JJavaError, match="checksum"):
        read_table(spark, str(tmp_path), "organizations").collect()


@pytest.mark.parametrize("reader", ["arrow", "spark"])
def test_audit_reports_all_invalid_files_with_either_reader(
    spark, tmp_path, monkeypatch, reader
):
    if reader == "spark":
        monkeypatch.setattr(footers, "_fetch_footer", {}.get)
    source_dir = tmp_path / "with space ž"
    put(source_dir, "a")
    put(
        source_dir,
        "b",
        cast_columns(id=pa.string()).drop(["terminated_on", "deleted_at"]),
    )
    put(source_dir, "c", cast_columns(id=pa.float64(), established_on=pa.string()))
    put(source_dir, "d", kept_share=0.5)
    put(source_dir, "e", kept_share=0)
    put(source_dir, "f/g", lost=1)
    put(source_dir, "h[1]")
    audit_df = (
        audit_table(spark, str(source_dir), "organizations")
        .orderBy("path")
        .drop("path")
    )
    assert list(map(tuple, audit_df.collect())) == [
        ("ok", [], 2),
        ("missing_column", ["deleted_at", "terminated_on"], 2),
        ("wrong_type", ["established_on", "id"], 2),
        *[("unreadable", [], None)] * 3,
        ("ok", [], 2),
    ]


def test_partition_reports_most_severe_file_status(spark, tmp_path, capsys):
    write_tables(tmp_path, {})
    assert main(["audit", "--source", str(tmp_path)]) == 0
    put(tmp_path, "year=1/a", ROWS.drop("terminated_on"))
    put(tmp_path, "year=1/b", ROWS.drop("deleted_at"))
    put(tmp_path, "year=1/c", cast_columns(id=pa.string()))
    put(tmp_path, "year=2/a", ROWS.drop("id"))
    put(tmp_path, "year=2/b", kept_share=0.9)
    partitions_df = audit_parts(audit_delivery(spark, str(tmp_path))).filter(
        "table_name = 'organizations'"
    )
    assert collect_sorted_tuples(partitions_df.drop("table_name")) == [
        ("", "ok", [], 0, 1),
        ("year=1", "missing_column", ["deleted_at", "terminated_on"], 6, 3),
        ("year=2", "unreadable", [], None, 2),
    ]
    assert main(["audit", "--source", str(tmp_path)]) == 1
    assert "year=1: missing_column deleted_at terminated_on" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("name_entries", "effective_to"),
        *[
            ("company_feed", name)
            for name in ("seq", "ico", "latitude", "keywords", "sent_at")
        ],
    ],
)
def test_new_file_with_missing_column_fails_stream_until_redelivered(
    spark, sample, tmp_path, table, column
):
    full_table = pq.read_table(f"{sample}/{table}.parquet")
    table_dir = tmp_path / f"{table}.parquet"
    table_dir.mkdir()
    pq.write_table(full_table[:50], table_dir / "early.parquet")
    stream_df = stream_table(spark, str(tmp_path), table)
    store = TableStore(spark, f"{tmp_path}/out")

    def run_stream() -> None:
        query = write_batches(
            stream_df,
            store,
            "copy",
            lambda version, batch_df: version.replace(table, batch_df),
        )
        query.awaitTermination()

    pq.write_table(full_table[50:].drop(column), table_dir / "late.parquet")
    with pytest.raises(
        StreamingQueryException, match=rf"lacks the column {column} in \S+/late"
    ):
        run_stream()
    assert not store.current().tables

    pq.write_table(full_table[50:], table_dir / "late.parquet")
    run_stream()
    assert_same_rows(store.current().read(table), read_table(spark, sample, table))
