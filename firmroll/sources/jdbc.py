"""JDBC access: parallel reads and writes through Spark, and short transactions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from firmroll.errors import ConfigurationError


def _get_result_value(result_set, column_index: int, java_class: str) -> object:
    if java_class.startswith("java.lang."):
        return result_set.getObject(column_index)
    if java_class != "java.sql.Timestamp":
        return result_set.getString(column_index)
    timestamp = result_set.getTimestamp(column_index)
    return (
        None
        if timestamp is None
        else datetime.fromisoformat(timestamp.toInstant().toString())
    )


class Transaction:
    """Runs SQL on a single connection. Intended for parameters and small results, not bulk data."""

    def __init__(self, jvm, connection):
        self._jvm = jvm
        self._connection = connection

    def execute(self, sql: str, *parameters: object) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._prepared(sql, parameters) as statement:
            return statement.executeLargeUpdate()

    def fetch(self, sql: str, *parameters: object, limit: int | None = 1) -> list[list]:
        """Fetch up to ``limit`` rows (all if None), with timestamps as datetimes and dates as text."""
        with self._prepared(sql, parameters) as statement:
            statement.setMaxRows(limit or 0)
            result_set, rows = statement.executeQuery(), []
            metadata = result_set.getMetaData()
            java_classes = [
                metadata.getColumnClassName(i + 1)
                for i in range(metadata.getColumnCount())
            ]
            while result_set.next():
                rows.append(
                    [
                        _get_result_value(result_set, *column)
                        for column in enumerate(java_classes, 1)
                    ]
                )
            return rows

    def count(self, table_expr: str, *parameters: object) -> int:
        """Count the rows in ``table_expr``, a table name with an optional WHERE clause."""
        return self.fetch(f"SELECT COUNT(*) FROM {table_expr}", *parameters)[0][0]

    def has_table(self, table: str) -> bool:
        metadata = self._connection.getMetaData()
        identifier = (
            table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
        )
        schema, _, name = identifier.rpartition(".")
        result_set = metadata.getTables(
            None, schema or self._connection.getSchema(), name, None
        )
        try:
            return result_set.next()
        finally:
            result_set.close()

    @contextmanager
    def _prepared(self, sql: str, parameters: tuple) -> Iterator:
        statement = self._connection.prepareStatement(sql)
        try:
            for position, value in enumerate(parameters, 1):
                if isinstance(value, datetime):
                    instant = self._jvm.java.time.Instant.parse(
                        value.astimezone(UTC).isoformat()
                    )
                    value = getattr(self._jvm.java.sql.Timestamp, "from")(instant)
                statement.setObject(position, value)
            yield statement
        finally:
            statement.close()


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``properties`` may include user, password and Spark JDBC options.

    ``connections`` limits the concurrent read or write tasks per table. ``table_names`` maps logical
    table names to physical names where they differ. A source table may also map to a subquery that
    aliases columns, such as ``(SELECT id AS entry_id, ...) AS names``.
    """

    url: str | None = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    table_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.url:
            raise ConfigurationError("the JDBC URL of the database is not set")

    def table(self, name: str) -> str:
        return self.table_names.get(name, name)

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back if the block raises."""
        jvm = spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield Transaction(jvm, connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def fetch(self, spark: SparkSession, query: str) -> list[list]:
        """Run a query in its own transaction and return all rows. Intended for small results."""
        with self.transaction(spark) as txn:
            return txn.fetch(query, limit=None)

    def read(self, spark: SparkSession, table: str, predicates: list[str]) -> DataFrame:
        """Read a table with one partition per predicate and lowercase its column names."""
        df = spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.options()
        )
        return df.toDF(*(name.lower() for name in df.columns))

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows in batches, with one transaction per task."""
        options = self.options() | {"numPartitions": str(self.connections)}
        df.write.jdbc(self.url, table, mode="append", properties=options)

    def options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer."""
        return {"fetchsize": "5000", "batchsize": "1000", **self.properties}
