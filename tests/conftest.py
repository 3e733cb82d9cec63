from contextlib import suppress
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError

from firmroll.session import STATE_BUCKETS, build_session
from firmroll.sources.jdbc import Database
from firmroll.sources.scratch import Scratch
from tests.awkward import make_edge_case_tables
from tests.support import get_explain_output, get_sample_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        STATE_BUCKETS: "4",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the query plan of every intermediate table that a test materializes."""
    plans = []
    original_materialize = Scratch.materialize

    def record_plan(scratch, df):
        plans.append(get_explain_output(df))
        return original_materialize(scratch, df)

    monkeypatch.setattr(Scratch, "materialize", record_plan)
    return plans


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Write tables that are empty except for the dictionaries and the two meta rows."""
    tables = make_edge_case_tables()
    minimal_tables = {"keyword_dictionaries": tables["keyword_dictionaries"]}
    for slot in ("companies_a", "companies_b"):
        minimal_tables[slot] = [
            row for row in tables[slot] if row["row_type"] == "meta"
        ]
    return write_tables(tmp_path_factory.mktemp("empty"), minimal_tables)


@pytest.fixture
def new_database(spark):
    """Yield a factory for in-memory Derby databases in Spark's JVM."""
    java = spark.sparkContext._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    urls = []

    def create_database(**settings) -> Database:
        urls.append(f"jdbc:derby:memory:{uuid4().hex}")
        java.sql.DriverManager.getConnection(f"{urls[-1]};create=true").close()
        return Database(urls[-1], connections=3, **settings)

    yield create_database
    for url in urls:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
