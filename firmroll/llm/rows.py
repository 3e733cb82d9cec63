"""Column expressions and joins shared by the corpus operators. All run entirely in the JVM."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"
# Bloom filter size, in 64-bit words.
FILTER_WORDS = 1 << 17


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def collapse_white_space(text: Column) -> Column:
    """Collapse runs of whitespace to a single space and trim. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )


def row_key(*extra_cols: str) -> Column:
    """Build a composite key that distinguishes documents even when ids are null or duplicated."""
    doc_id = F.col("doc_id").cast("long").alias("id")
    return F.struct(doc_id, F.xxhash64("text").alias("digest"), *extra_cols)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add every field of a struct as a top-level column."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    field_cols = {
        field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(field_cols).drop(temp_col)


def apply_bloom_filter(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter to rows whose ``key`` may be in ``keys``, without shuffling ``df``.

    Broadcasts a Bloom filter of at most ``FILTER_WORDS`` rows, regardless of the key count. Millions
    of keys saturate it and raise the false positive rate, but there are never false negatives.
    """
    hash_sql = f"xxhash64({key})"
    index_col = temp_column_name()
    bits_col = temp_column_name()
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, int({hash_sql} >> {n}))" for n in (40, 46, 52))
    )
    word_index = F.expr(f"pmod({hash_sql}, {FILTER_WORDS})")
    bloom = keys.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(bitmask).alias(bits_col)
    )
    might_contain = (F.col(index_col) == word_index) & (
        F.col(bits_col).bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom), might_contain, "left_semi")


def join_results(
    docs: DataFrame, results: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left-join the non-key columns of ``results``, which must have at most one row per ``key``.

    The join key defaults to ``row_key()``. Unmatched documents get nulls.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    # Precompute the join key so that the text column can be pruned unless a later step reads it.
    keyed_docs = docs.withColumn(key_col, row_key() if key is None else key)
    result_structs = results.select(F.struct("*").alias(result_col))
    joined = keyed_docs.join(
        result_structs, F.col(key_col) == F.col(result_col)["key"], "left"
    )
    return with_struct_fields(joined, F.col(result_col).dropFields("key")).drop(
        key_col, result_col
    )
