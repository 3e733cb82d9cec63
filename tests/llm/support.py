"""Small synthetic corpora and test helpers."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_dicts, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba de ki lo mu na re si to vu ther ing".split()

# Column names that the operators use internally, plus some that need escaping in Spark.
CONFLICTING_COLUMNS = (
    "key count row word hash node start runs words others a.b tick`s".split()
)


def make_prose(random: Random, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    words = [
        "".join(random.choices(syllables, k=random.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (random.random() < 0.1) for word in words)


def make_corrupted_prose(random: Random, kind: int, n_words: int) -> str:
    """Generate prose corrupted in one of four ways, selected by ``kind``."""
    words = make_prose(random, n_words).split()
    return [
        " ".join(word + random.choice(["###", "$$$", "***"]) for word in words),
        " | ".join(words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word for word in words[::10] for _ in range(10)),
    ][kind % 4]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and long texts, and duplicate texts, rows and ids."""
    random = Random(0)
    first_text = make_prose(random, 70)
    second_text = make_prose(random, 70)
    return [
        (1, None, "xx", "a"),
        (2, "", None, "a"),
        (3, " \t\n\x0b\x0c\r ", "xx", None),
        (4, "One", "yy", "b"),
        (5, "Žluťoučký KŮŇ \x1c 🐝\x00 <|endoftext|>  it's   x\n\n", "yy", ""),
        (6, make_prose(random, 200_000), "xx", "a"),
        (7, "ab" * 20_000, "xx", "b"),
        (8, first_text, "xx", "a"),
        (9, first_text, "xx", "b"),
        (9, first_text, "xx", "b"),
        (9, second_text, "xx", "b"),
        (-10, second_text.replace(" ", "\r\n "), "xx", None),
        (None, first_text, "xx", "a"),
        (None, None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with internal operator columns and with ``output_cols``."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, *output_cols]}
    )


def collect_and_check_passthrough(
    result: DataFrame, n_rows: int | None = None
) -> list[dict]:
    """Collect ``result``, checking its passthrough columns and, if given, its row count."""
    rows = collect_dicts(result)
    assert len(set(result.columns)) == len(result.columns)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    assert n_rows in (None, len(rows))
    return rows


def assert_native(*plans: str) -> None:
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
