"""Text normalization for comparing names, descriptions and dictionary terms."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation treated as word separators. Every other symbol is part of a word.
PUNCTUATION = "'\"()/,.;:+!?[]{}|\\-"

# All Unicode whitespace (the highest is U+3000), plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

STEM_LENGTH = 5

_SEPARATOR_RUN = rf"[{re.escape(PUNCTUATION)} \t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\p{{Z}}]+"


def strip_accents(text: Column | str) -> Column:
    """Decompose text to NFD and remove its nonspacing marks. Null becomes ''.

    Spark has no normalization function, but it bundles ICU, so this runs in the JVM. Spark does
    not allow a ``reflect`` call in a join condition or an aggregate, so select the result first.
    """
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        F.coalesce(text, F.lit("")),
        F.lit(False),
    )
    return F.regexp_replace(decomposed, r"\p{Mn}", "")


def normalize_text(text: Column | str) -> Column:
    """Normalize text to lowercase, accent-free words separated by single spaces.

    'Žuvo & Ťal, s.r.o.' becomes 'zuvo and tal s r o'. The result is never null.
    """
    expanded = F.replace(F.lower(strip_accents(text)), F.lit("&"), F.lit(" and "))
    return F.trim(F.regexp_replace(expanded, _SEPARATOR_RUN, " "))


def normalized_to_slug(normalized_text: Column | str) -> Column:
    """Join the words of normalized text with underscores."""
    return F.replace(normalized_text, F.lit(" "), F.lit("_"))


def slugify_label(text: Column | str) -> Column:
    """Convert text to a segment label slug: 'Lock & Key' becomes 'lock_and_key'."""
    return normalized_to_slug(normalize_text(text))


def trim_white_space(text: Column | str) -> Column:
    """Trim all Unicode whitespace; Spark's built-in ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(normalized_text: Column | str) -> Column:
    """Split normalized text into words, preserving order."""
    return F.array_remove(F.split(normalized_text, " "), "")


def stem(word: Column | str) -> Column:
    """Truncate a word to a fixed-length prefix, which most of its inflected forms share."""
    return F.left(word, F.lit(STEM_LENGTH))


def normalize_search_fields(fields: Column) -> Column:
    """Normalize an array of fields, then drop empty values and later duplicates."""
    return F.array_distinct(F.array_remove(F.transform(fields, normalize_text), ""))


def trigrams(text: Column) -> Column:
    """Return the distinct character (code point) trigrams of a text."""
    starts = F.sequence(F.lit(1), F.length(text) - 2)
    ngrams = F.array_distinct(
        F.transform(starts, lambda start: F.substring(text, start, 3))
    )
    return F.when(F.length(text) >= 3, ngrams).otherwise(F.array())
