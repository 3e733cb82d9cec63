"""SQL statement builders for creating and updating the target database.

The statements are shared by the JDBC refresh and the bulk-load script. The ``now`` parameter is
always a SQL expression for the run timestamp.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmroll import schemas
from firmroll.errors import ConfigurationError
from firmroll.sources.jdbc import Database

IS_COMPANY = "row_type = 'company'"
IS_META = "row_type = 'meta'"
# Standard SQL ignores trailing spaces in string comparisons, so compare lengths for an exact match.
_KEY_JOIN_CONDITION = (
    "staged.ico = stored.ico AND LENGTH(staged.ico) = LENGTH(stored.ico)"
)
# String columns used in comparisons, which some databases do not support on their CLOB type.
_COMPARED_COLUMNS = ("ico", "row_type", "stage_id", "slot")
_COMPANY_COLUMNS = ("row_type", "ico", *schemas.ATTRIBUTES)


@dataclass(frozen=True)
class Dialect:
    """A database's capabilities and its mapping from Spark types to column types.

    Without an array type, keywords are stored as JSON strings. If string comparisons ignore
    trailing spaces, the cache's primary key includes the key length. If creating an index does not
    collect statistics, a new staging table is analyzed before it is merged.
    """

    types: Mapping[str, str]
    compared_text: str
    has_lists: bool
    compares_exactly: bool
    needs_analyze: bool

    def create_table(
        self, table: str, schema: str, *extra_definitions: str, **rules: str
    ) -> str:
        """Build a CREATE TABLE statement from a Spark DDL schema.

        ``rules`` maps column names to constraints. ``extra_definitions`` follow the columns.
        """

        def build_column_ddl(field) -> str:
            spark_type = field.dataType.simpleString()
            sql_type = (
                self.compared_text
                if field.name in _COMPARED_COLUMNS
                else self.types.get(spark_type, spark_type)
            )
            return f"{field.name} {sql_type} {rules.get(field.name, '')}".rstrip()

        definitions = [
            *map(build_column_ddl, StructType.fromDDL(schema)),
            *extra_definitions,
        ]
        return f"CREATE TABLE {table} ({', '.join(definitions)})"

    def create_cache(self, table: str) -> str:
        """Build the cache table DDL. Defaults let applications insert only a key and contacts."""
        key_definitions = ["PRIMARY KEY (ico)"]
        if not self.compares_exactly:
            length_column = "ico_length int NOT NULL GENERATED ALWAYS AS (LENGTH(ico))"
            key_definitions = [length_column, "PRIMARY KEY (ico, ico_length)"]
        empty_array = "{}" if self.has_lists else "[]"
        constraints = dict.fromkeys(
            ["created_at", "updated_at"], "NOT NULL DEFAULT CURRENT_TIMESTAMP"
        )
        constraints |= {
            "ico": "NOT NULL",
            "keywords": f"NOT NULL DEFAULT '{empty_array}'",
        }
        return self.create_table(
            table, schemas.CACHE_SCHEMA, *key_definitions, **constraints
        )

    def time_parameter(self) -> str:
        """Return a timestamp bind parameter, cast so that it can be used in a select list."""
        return f"CAST(? AS {self.types.get('timestamp', 'timestamp')})"

    def encode(self, df: DataFrame) -> DataFrame:
        return (
            df if self.has_lists else df.withColumn("keywords", F.to_json("keywords"))
        )

    def decode(self, df: DataFrame) -> DataFrame:
        keywords_array = F.from_json("keywords", "array<string>")
        return df if self.has_lists else df.withColumn("keywords", keywords_array)


POSTGRESQL = Dialect(
    {
        "string": "text",
        "array<string>": "text[]",
        "double": "double precision",
        "timestamp": "timestamp with time zone",
    },
    compared_text="text",
    has_lists=True,
    compares_exactly=True,
    needs_analyze=True,
)
DERBY = Dialect(
    {"string": "clob", "array<string>": "clob"},
    compared_text="varchar(1000)",
    has_lists=False,
    compares_exactly=False,
    needs_analyze=False,
)
DIALECTS = {"jdbc:postgresql:": POSTGRESQL, "jdbc:derby:": DERBY}


def get_dialect(database: Database) -> Dialect:
    """Return the dialect matching the database's JDBC URL prefix."""
    for prefix, dialect in DIALECTS.items():
        if database.url.startswith(prefix):
            return dialect
    raise ConfigurationError(
        f"the target's URL must start with one of {', '.join(DIALECTS)}"
    )


def create_index(table: str, key: str) -> str:
    return f"CREATE INDEX {table.split('.')[-1]}_key ON {table} ({key})"


def lock_meta_row(slot_table: str) -> str:
    """Build a no-op UPDATE that locks the meta row against other writers until commit."""
    return f"UPDATE {slot_table} SET is_active = is_active WHERE {IS_META}"


def lock_table(table: str) -> str:
    """Build a LOCK TABLE statement that blocks other writers. PostgreSQL still allows reads."""
    return f"LOCK TABLE {table} IN EXCLUSIVE MODE"


def insert_companies(slot_table: str, staging_table: str, now: str) -> str:
    """Build an INSERT that copies the staged companies into a slot with no company rows."""
    columns = ", ".join(_COMPANY_COLUMNS)
    return f"INSERT INTO {slot_table} ({columns}, updated_at) SELECT {columns}, {now} FROM {staging_table}"


def upsert_companies(slot_table: str, staging_table: str, now: str) -> str:
    """Build a MERGE that upserts the staged companies without changing the slot's meta row."""
    assignments = ", ".join(f"{name} = staged.{name}" for name in schemas.ATTRIBUTES)
    return (
        f"MERGE INTO {slot_table} AS stored USING {staging_table} AS staged "
        f"ON {_KEY_JOIN_CONDITION} AND stored.{IS_COMPANY} "
        f"WHEN MATCHED THEN UPDATE SET {assignments}, updated_at = {now} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(_COMPANY_COLUMNS)}, updated_at) "
        f"VALUES ({', '.join(f'staged.{name}' for name in _COMPANY_COLUMNS)}, {now})"
    )


def merge_cache(cache_table: str, staging_table: str, now: str) -> list[str]:
    """Build the statements that sync the cache to exactly the staged keys and keywords.

    No statement references a contact column. The table lock blocks applications from adding
    contacts concurrently, which could otherwise conflict with the insert.
    """
    from_staged_where = f"FROM {staging_table} AS staged WHERE"
    aliased_cache = f"{cache_table} AS stored"
    return [
        lock_table(cache_table),
        f"DELETE FROM {aliased_cache} WHERE NOT EXISTS (SELECT * {from_staged_where} {_KEY_JOIN_CONDITION})",
        f"UPDATE {aliased_cache} SET updated_at = {now}, "
        f"keywords = (SELECT keywords {from_staged_where} {_KEY_JOIN_CONDITION})",
        f"INSERT INTO {cache_table} (ico, keywords, created_at, updated_at) "
        f"SELECT ico, keywords, {now}, {now} {from_staged_where} "
        f"NOT EXISTS (SELECT * FROM {aliased_cache} WHERE {_KEY_JOIN_CONDITION})",
    ]


def unstaged_companies(slot_table: str, staging_table: str) -> str:
    """Build a ``table WHERE ...`` fragment for companies whose non-empty key is not staged."""
    return (
        f"{slot_table} AS stored WHERE {IS_COMPANY} AND LENGTH(ico) > 0 "
        f"AND NOT EXISTS (SELECT * FROM {staging_table} AS staged WHERE {_KEY_JOIN_CONDITION})"
    )
