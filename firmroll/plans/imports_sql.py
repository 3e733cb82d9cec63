"""DuckDB reference query for the import plan: column statistics of the tables before export."""

from firmroll import schemas


def _column_stats(table: str, column: str, data_type: str) -> str:
    string_stats = (
        f"count(*) FILTER ({column} = ''), coalesce(sum(length({column})), 0)::BIGINT"
    )
    return f"""
        SELECT '{table}', '{column}', count(*), count(*) - count({column}),
            count(DISTINCT {column}), {string_stats if data_type == "string" else "NULL, NULL"}
        FROM {table}"""


_ALL_COLUMN_STATS = " UNION ALL ".join(
    _column_stats(table, *column_ddl.split())
    for table, schema_ddl in schemas.REGISTER_SCHEMAS.items()
    for column_ddl in schema_ddl.split(",")
)

REGISTER_IMPORT = f"""
SELECT * FROM ({_ALL_COLUMN_STATS})
    figures (table_name, column_name, n_rows, n_null, n_distinct, n_empty, n_chars)
"""
