from dataclasses import replace
from datetime import date

import pytest

from firmroll.errors import SourceError
from firmroll.sources.csv_export import export_register, import_register, read_export
from firmroll.sources.store import TableStore
from firmroll.sources.tables import scan_registry
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_tuples,
    utc,
    write_exports,
)

# Synthetic strings that cover CSV parsing edge cases.
TEXTS = [
    None,
    "",
    " ",
    " x ",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "\\N",
    "null",
    ",",
    "#x",
    "\ufeffx",
]
TEXTS += ["\r", "\n", "a\r\nb", "a\n\nb", '",\n"', "a\x00b", "e\u0301", "🐝" * 30_000]


def test_csv_round_trip_preserves_values(spark, awkward, tmp_path):
    boundary_values = date(1, 1, 1), date(9999, 12, 31), utc(1880, 1, 1, 0, 0, 0, 1)
    rows = [
        (i - 2**63, 2**63 - 1, text, *boundary_values) for i, text in enumerate(TEXTS)
    ]
    names_df = make_df(spark, "name_entries", rows)
    register = replace(scan_registry(spark, awkward), name_entries=names_df)
    export_register(register, f"{tmp_path}/exports")
    imported = import_register(
        f"{tmp_path}/exports", TableStore(spark, f"{tmp_path}/tables")
    )
    for name, df in imported.tables().items():
        assert_same_rows(df, register.tables()[name])


def test_columns_are_resolved_by_name(spark, tmp_path):
    write_exports(
        tmp_path, activity_codes='"name",note,id\r\nTrade,x,1\r\n"",,2\r\n,,3\r\n'
    )
    codes_df = read_export(spark, str(tmp_path), "activity_codes")
    assert collect_sorted_tuples(codes_df) == [(1, "Trade"), (2, ""), (3, None)]


@pytest.mark.parametrize(
    ("files", "cause"),
    [
        ({"activity_codes": None}, "not found"),
        ({"activity_codes": "id\n1\n"}, "lacks the columns name"),
        ({"activity_codes": "id,name\none,Trade\n"}, "does not fit"),
        ({"activity_codes": "id,name\n1\n"}, "does not fit"),
        ({"activity_entries": ["1,x,2020-02-30,,"]}, "does not fit"),
    ],
)
def test_invalid_table_aborts_entire_import(spark, tmp_path, files, cause):
    write_exports(tmp_path, **files)
    store = TableStore(spark, f"{tmp_path}/tables")
    with pytest.raises(SourceError, match=cause):
        import_register(str(tmp_path), store)
    assert not store.current().tables
