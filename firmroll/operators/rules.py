"""Parsing of hand-written JSON dictionaries into normalized rule tables.

A dictionary is an array of rules, either at the top level or under the key "rules". A rule has a
``keyword`` (the segment's label), an array of ``terms`` and an optional ``minHits``. The files are
edited by hand, so values of the wrong type are coerced or dropped instead of failing the job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.functions.lists import distinct_non_empty, array_or_empty
from firmroll.functions.text import normalize_text, slugify_label

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_NUMERIC_TYPE_PATTERN = "^(BIGINT|DECIMAL|DOUBLE)"
_MAX_INT = 2**31 - 1


def is_valid_json(body: Column | str) -> Column:
    """Return true if the text is exactly one JSON value.

    Spark's parser ignores anything after the first value, so the text is wrapped in an object and
    in an array, and both must parse completely. No trailing content is valid in both wrappers.
    """
    wrapped = F.concat(F.lit('{"value": '), body, F.lit(', "complete": true}'))
    is_complete = F.from_json(wrapped, "complete boolean", _STRICT_JSON_OPTIONS)[
        "complete"
    ].isNotNull()
    n_values = F.json_array_length(F.concat(F.lit("["), body, F.lit(", true]")))
    return is_complete & n_values.eqNullSafe(2)


def scan_rules(files: DataFrame) -> DataFrame:
    """Explode valid files into one row per rule: ``country_code``, ``rule_pos`` and raw JSON."""

    def parse_rule_array(element_type: str) -> Column:
        top_level = F.from_json("body", f"array<{element_type}>", _STRICT_JSON_OPTIONS)
        return F.coalesce(
            top_level,
            F.from_json("body", f"rules array<{element_type}>", _STRICT_JSON_OPTIONS)[
                "rules"
            ],
        )

    def nullify_json_string(text: Column, value: Column) -> Column:
        """Return null for JSON strings, so one containing a rule is not mistaken for an object."""
        return F.when(~F.schema_of_variant(value).eqNullSafe("STRING"), text)

    rules = F.zip_with(
        parse_rule_array("string"),
        array_or_empty(parse_rule_array("variant")),
        nullify_json_string,
    )
    valid_files = files.filter(is_valid_json("body"))
    return valid_files.select(
        "country_code", F.posexplode(rules).alias("rule_pos", "rule")
    )


def _parse_term(value: Column, text: Column) -> Column:
    """Return the normalized term, or '' for null, false, zero and non-scalar values."""
    is_string = F.schema_of_variant(value) == "STRING"
    return normalize_text(
        F.when(is_string | F.try_variant_get(value, "$", "boolean"), text)
    )


def _parse_min_hits(value: Column) -> Column:
    """Parse a number (truncated) or integer string as an int of at least 1, defaulting to 1."""
    is_number = F.schema_of_variant(value).rlike(_NUMERIC_TYPE_PATTERN)
    is_integer_string = F.try_variant_get(value, "$", "string").rlike(
        r"^\s*[+-]?\d+\s*$"
    )
    number = F.when(
        is_number | is_integer_string, F.try_variant_get(value, "$", "double")
    )
    return F.least(F.greatest(number, F.lit(1)), F.lit(_MAX_INT)).cast("int")


def prepare_rules(raw_rules: DataFrame) -> DataFrame:
    """Return valid rules with a label slug, distinct normalized terms in order and ``min_hits``."""
    parsed = raw_rules.withColumns(
        {
            "typed": F.from_json(
                "rule", "keyword variant, terms array<variant>, minHits variant"
            ),
            "text": F.from_json("rule", "keyword string, terms array<string>"),
        }
    )
    is_scalar = ~F.schema_of_variant("typed.keyword").rlike("^(ARRAY|OBJECT)")
    cleaned = parsed.filter(is_scalar).select(
        "country_code",
        "rule_pos",
        slugify_label("text.keyword").alias("keyword"),
        distinct_non_empty(F.zip_with("typed.terms", "text.terms", _parse_term)).alias(
            "terms"
        ),
        _parse_min_hits(F.col("typed.minHits")).alias("min_hits"),
    )
    return cleaned.filter("keyword != '' AND size(terms) > 0")


def explode_rule_terms(rules: DataFrame) -> DataFrame:
    """Return one row per rule and ``term``."""
    return rules.withColumn("term", F.explode("terms")).drop("terms")
