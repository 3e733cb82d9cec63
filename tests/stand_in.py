"""A fake PostgreSQL database backed by in-process DuckDB, which has a compatible SQL dialect.

Executes and logs the statements the library would send. It cannot reproduce PostgreSQL's locking
or transaction isolation, so those statements are logged but not executed.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from firmroll.sources.jdbc import Database

SNAPSHOT_ID = "00000003-0000001B-1"
_LOG_ONLY_PREFIXES = ("LOCK TABLE", "SET ", "\\set", "\\encoding")
_DIALECT_REPLACEMENTS = {
    "pg_export_snapshot()": f"'{SNAPSHOT_ID}'",
    "DEFAULT '{}'": "DEFAULT []",
}


class _Session:
    def __init__(self, connection: duckdb.DuckDBPyConnection, log: list[str]):
        self._connection, self._log = connection, log

    def fetch(self, sql: str, *parameters: object, limit: int | None = 1) -> list[list]:
        self._log.append(sql)
        if sql.startswith(_LOG_ONLY_PREFIXES):
            return []
        for postgres_sql, duckdb_sql in _DIALECT_REPLACEMENTS.items():
            sql = sql.replace(postgres_sql, duckdb_sql)
        if not sql.startswith("SELECT"):
            return self._connection.execute(sql, parameters).fetchall()
        result = self._connection.sql(sql, params=parameters).to_arrow_table()
        return [list(row) for row in zip(*(col.to_pylist() for col in result.columns))][
            :limit
        ]

    def execute(self, sql: str, *parameters: object) -> int:
        return sum(row[0] for row in self.fetch(sql, *parameters))

    def count(self, from_clause: str, *parameters: object) -> int:
        return self.fetch(f"SELECT COUNT(*) FROM {from_clause}", *parameters)[0][0]

    def has_table(self, table: str) -> bool:
        return self.count("information_schema.tables WHERE table_name = ?", table) > 0


@dataclass(frozen=True)
class FakeDatabase(Database):
    """Test double that records each statement in ``log`` and Spark read options in ``reads``."""

    url: str = "jdbc:postgresql:stand-in"
    engine: duckdb.DuckDBPyConnection = field(default_factory=duckdb.connect)
    log: list[str] = field(default_factory=list)
    reads: list[dict] = field(default_factory=list)

    @contextmanager
    def transaction(self, spark: SparkSession | None = None) -> Iterator[_Session]:
        with self.engine.cursor() as connection:
            session = _Session(connection, self.log)
            session.execute("BEGIN")
            yield session
            session.execute("COMMIT")

    def read(self, spark: SparkSession, table: str, predicates: list[str]) -> DataFrame:
        self.reads.append(self.options())
        query = " UNION ALL ".join(
            f"SELECT * FROM {table} WHERE {predicate}" for predicate in predicates
        )
        self.log.append(query)
        with self.engine.cursor() as connection:
            return spark.createDataFrame(connection.sql(query).to_arrow_table())

    def append(self, table: str, df: DataFrame) -> None:
        with self.engine.cursor() as connection:
            connection.register("arriving", df.toArrow())
            connection.execute(f"INSERT INTO {table} BY NAME SELECT * FROM arriving")

    def rows(self, query: str) -> list[tuple]:
        with self.transaction() as session:
            return sorted(map(tuple, session.fetch(query, limit=None)), key=repr)

    def run_script(self, script: Path) -> None:
        """Emulate psql by running a script in a new session. Expects one statement per line."""
        with self.engine.cursor() as connection:
            session = _Session(connection, self.log)
            for line in script.read_text().splitlines():
                if copy_match := re.fullmatch(r"\\copy (.*) FROM '(.*)'", line):
                    for row in parse_copy_rows(
                        (script.parent / copy_match[2]).read_bytes().decode()
                    ):
                        placeholders = ", ".join("?" * len(row))
                        session.execute(
                            f"INSERT INTO {copy_match[1]} VALUES ({placeholders})", *row
                        )
                elif line and not line.startswith("--"):
                    session.execute(line)


def parse_copy_rows(content: str) -> list[list]:
    """Parse PostgreSQL COPY text format into rows. Fields in braces are assumed to be arrays."""

    def unescape(text: str, escapes: dict[str, str]) -> str:
        return re.sub(r"\\(.)", lambda match: escapes.get(match[1], match[1]), text)

    def parse_field(raw_field: str) -> str | list[str] | None:
        text = unescape(raw_field, {"t": "\t", "n": "\n", "r": "\r"})
        if text.startswith("{"):
            return [
                unescape(item, {}) for item in re.findall(r'"((?:[^"\\]|\\.)*)"', text)
            ]
        return None if raw_field == r"\N" else text

    return [
        list(map(parse_field, line.split("\t"))) for line in content.split("\n")[:-1]
    ]
