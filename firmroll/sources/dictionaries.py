"""Load term dictionaries from JSON files or from a table of JSON strings.

Both sources are read into a DataFrame with one ``country_code`` and JSON ``body`` per dictionary.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.errors import ConfigurationError, DictionaryError
from firmroll.operators.dictionary import (
    DEFAULT_COUNTRY,
    BroadcastDictionary,
    Dictionary,
)
from firmroll.operators.rules import (
    is_valid_json,
    prepare_rules,
    explode_rule_terms,
    scan_rules,
)
from firmroll.session import get_max_dictionary_bytes
from firmroll.sources.files import HadoopFileSystem
from firmroll.sources.tables import read_table

DICTIONARY_TABLE = "keyword_dictionaries"
FILE_PATTERN = "{country}.json"


def read_dictionary_files(
    spark: SparkSession, paths: list[str], file_name_regex: str
) -> DataFrame:
    """Read UTF-8 JSON files. The first group of ``file_name_regex`` captures the country code."""
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return spark.read.text(paths, wholetext=True).select(
        F.regexp_extract(file_name, file_name_regex, 1).alias("country_code"),
        F.col("value").alias("body"),
    )


def read_dictionaries(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> DataFrame:
    """Read all dictionaries in ``folder`` whose file names match ``pattern``.

    The pattern is a file name with a ``{country}`` placeholder for the country code. If omitted,
    the folder's dictionary table is read if it exists; otherwise ``FILE_PATTERN`` is used.
    """
    fs = HadoopFileSystem(spark, folder)
    if not pattern and fs.exists(f"{folder}/{DICTIONARY_TABLE}.parquet"):
        return read_table(spark, folder, DICTIONARY_TABLE)
    pattern = pattern or FILE_PATTERN
    if pattern.count("{country}") != 1:
        raise ConfigurationError(
            f"the file name pattern {pattern} needs one {{country}}"
        )
    file_name_regex = (
        "^" + "(.+)".join(map(re.escape, pattern.split("{country}"))) + "$"
    )
    paths = [
        f"{folder}/{name}"
        for name in fs.names(folder)
        if re.match(file_name_regex, name)
    ]
    if not paths:
        raise DictionaryError(f"dictionaries not found in {folder}")
    return read_dictionary_files(spark, paths, file_name_regex)


def extract_terms(dictionaries_df: DataFrame) -> DataFrame:
    """Return one row per usable rule and term across the given dictionaries."""
    return explode_rule_terms(prepare_rules(scan_rules(dictionaries_df)))


def resolve_dictionary_file(
    spark: SparkSession,
    folder: str | None,
    country: str = DEFAULT_COUNTRY,
    path: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Read ``path`` if given, else the folder's dictionary for the trimmed, lowercased country."""
    if path:
        if not HadoopFileSystem(spark, path).exists(path):
            raise DictionaryError(f"dictionary {path} not found")
        return read_dictionary_files(spark, [path], r"^(.*?)(\.[^.]*)?$")
    if not folder:
        raise DictionaryError(
            "dictionary not found: neither a folder nor a path was given"
        )
    matches_country = F.col("country_code") == country.strip().lower()
    return read_dictionaries(spark, folder, pattern).filter(matches_country)


def load_dictionary(
    spark: SparkSession,
    folder: str | None = None,
    country: str = DEFAULT_COUNTRY,
    path: str | None = None,
    pattern: str | None = None,
) -> Dictionary:
    """Load the dictionary selected by ``resolve_dictionary_file`` and prepare it for matching.

    Raises ``DictionaryError`` if it is missing, is not valid JSON or has no usable rule. A small,
    valid file takes one Spark job; the additional checks run only for other files.
    """
    dictionary_df = resolve_dictionary_file(spark, folder, country, path, pattern)
    is_broadcastable = F.octet_length("body") <= get_max_dictionary_bytes(spark)
    dictionary = BroadcastDictionary(
        extract_terms(dictionary_df.filter(is_broadcastable))
    )
    if not dictionary.is_empty():
        return dictionary
    display_name = path or f"'{country}' in {folder}"
    validation_row = dictionary_df.select(is_valid_json("body").alias("valid")).first()
    if validation_row is None:
        raise DictionaryError(f"dictionary {display_name} not found")
    if not validation_row.valid:
        raise DictionaryError(f"dictionary {display_name} is not valid JSON")
    dictionary = Dictionary.of(extract_terms(dictionary_df))
    if dictionary.is_empty():
        raise DictionaryError(f"dictionary {display_name} has no usable rule")
    return dictionary
