"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022): move a text's middle span to the end.

Each task classifies every byte of its texts and indexes the classes in one wavelet matrix. A unit,
such as a line, is terminated by certain byte classes, so summing their ranks gives the unit count,
and a binary search on those ranks finds both split points. The UDF returns only positions; the text
itself is rearranged in Spark.
"""

from functools import partial
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.errors import ConfigurationError
from firmroll.llm.batches import text_udf
from firmroll.llm.rows import temp_column_name
from firmroll.llm.wavelet import WaveletMatrix
from firmroll.llm.words import flatten_to_bytes

PLAIN, PSM, SPM = "plain", "psm", "spm"

# The last byte of a UTF-8 character carries the character's class; preceding bytes are INNER.
INNER, VISIBLE, BLANK, LINE_FEED = range(4)
# Byte classes that terminate each unit. Text after the last terminator also counts as a unit.
UNITS = {
    "line": (LINE_FEED,),
    "word": (BLANK, LINE_FEED),
    "character": (VISIBLE, BLANK, LINE_FEED),
}
_CUT_FIELDS = ("n", "prefix_bytes", "middle_bytes", "prefix_chars", "middle_chars")


class SentinelTokens(NamedTuple):
    """Tokens that mark the start of the prefix, suffix and middle segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    seed: int = 0,
    percent: int = 100,
    spm_percent: int = 50,
    markers: SentinelTokens = SentinelTokens(),
) -> DataFrame:
    """Add ``output``, ``form``, ``n`` (unit count), ``prefix_chars`` and ``middle_chars`` columns.

    About ``percent`` percent of the texts are split at two unit boundaries, which may coincide. Of
    these, ``spm_percent`` percent use suffix-prefix-middle (SPM) order and the rest use
    prefix-suffix-middle (PSM). All sampling is derived from a SHA-256 of the seed and ``doc_id``,
    so it is deterministic across reruns and duplicate rows. A null id is treated as empty.

    Null or empty text produces an empty output with form 'plain' and null lengths. Text containing
    a sentinel token also stays 'plain' with null lengths, since it could not be restored. Texts are
    never truncated and no shuffle is needed. Empty input yields an empty DataFrame. Other columns
    are preserved unless they share a name with an output column.
    """
    if unit not in UNITS:
        raise ConfigurationError(f"the unit must be one of {', '.join(UNITS)}")
    _validate_sentinels(markers)
    digest_col = temp_column_name()
    cuts_col = temp_column_name()
    draws = [
        F.conv(F.substring(digest_col, 1 + 8 * i, 8), 16, 10).cast("long")
        for i in range(4)
    ]
    locate_cuts_udf = text_udf(
        partial(_locate_cuts, unit=unit),
        ", ".join(f"{name} long" for name in _CUT_FIELDS),
    )
    seeded_id = F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    df = docs.withColumn(digest_col, F.sha2(seeded_id, 256))
    df = df.withColumn(cuts_col, locate_cuts_udf("text", *draws[:2]))

    text = F.coalesce("text", F.lit(""))
    is_plain = (text == "") | (draws[2] % 100 >= percent)
    for marker in markers:
        is_plain |= text.contains(marker)
    form = (
        F.when(is_plain, PLAIN).when(draws[3] % 100 < spm_percent, SPM).otherwise(PSM)
    )
    is_fim = F.col("form") != PLAIN
    cuts = F.col(cuts_col)
    output_columns = {
        "n": cuts["n"],
        "prefix_chars": F.when(is_fim, cuts["prefix_chars"]),
        "middle_chars": F.when(is_fim, cuts["middle_chars"]),
        "output": F.when(is_fim, _format_fim_text(text, cuts, markers)).otherwise(text),
    }
    return (
        df.withColumn("form", form)
        .withColumns(output_columns)
        .drop(digest_col, cuts_col)
    )


def restore_text(
    output: Column, form: Column, markers: SentinelTokens = SentinelTokens()
) -> Column:
    """Reconstruct the original text from a FIM output."""

    def text_after(marker: str) -> Column:
        return F.substring_index(output, marker, -1)

    def reassemble(prefix_terminator: str, suffix_terminator: str) -> Column:
        prefix = F.substring_index(text_after(markers.prefix), prefix_terminator, 1)
        suffix = F.substring_index(text_after(markers.suffix), suffix_terminator, 1)
        return F.concat(prefix, text_after(markers.middle), suffix)

    return (
        F.when(form == PSM, reassemble(markers.suffix, markers.middle))
        .when(form == SPM, reassemble(markers.middle, markers.prefix))
        .otherwise(output)
    )


def _validate_sentinels(markers: SentinelTokens) -> None:
    """Reject nested or overlapping sentinels, which could match falsely at segment boundaries."""
    nested = any(marker in other for marker, other in permutations(markers, 2))
    overlapping = any(
        other.startswith(marker[start:])
        for marker, other in product(markers, repeat=2)
        for start in range(1, len(marker))
    )
    if nested or overlapping:
        raise ConfigurationError("markers must neither contain nor overlap each other")


def _format_fim_text(text: Column, cuts: Column, markers: SentinelTokens) -> Column:
    prefix_bytes, middle_bytes = (
        cuts[name].cast("int") for name in ("prefix_bytes", "middle_bytes")
    )

    def build_segment(marker: str, *span: Column) -> Column:
        return F.concat(
            F.lit(marker), F.substr(text.cast("binary"), *span).cast("string")
        )

    prefix = build_segment(markers.prefix, F.lit(1), prefix_bytes)
    middle = build_segment(markers.middle, prefix_bytes + 1, middle_bytes)
    suffix = build_segment(markers.suffix, prefix_bytes + middle_bytes + 1)
    spm_case = F.when(F.col("form") == SPM, F.concat(suffix, prefix, middle))
    return spm_case.otherwise(F.concat(prefix, suffix, middle))


def _locate_cuts(texts: pa.Array, *draws: pa.Array, unit: str) -> pa.StructArray:
    data, offsets = flatten_to_bytes(texts)
    matrix = WaveletMatrix.of(_classify_bytes(data, offsets), n_bits=2)
    starts = offsets[:-1]
    ends = offsets[1:]
    terminators = UNITS[unit]
    # The last byte of a text terminates a unit regardless of its class.
    n_inner_boundaries = matrix.rank(
        terminators, np.maximum(ends - 1, starts)
    ) - matrix.rank(terminators, starts)
    n_units = n_inner_boundaries + (ends > starts)
    unit_offsets = np.sort([draw.to_numpy() % (n_units + 1) for draw in draws], axis=0)
    cuts = [
        starts,
        *(
            matrix.select(terminators, unit_offset, starts, ends)
            for unit_offset in unit_offsets
        ),
    ]
    char_offsets = [matrix.rank(UNITS["character"], cut) for cut in cuts]
    columns = [n_units, *np.diff(cuts, axis=0), *np.diff(char_offsets, axis=0)]
    return pa.StructArray.from_arrays(columns, _CUT_FIELDS)


def _classify_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    class_lookup = np.full(256, VISIBLE, np.uint8)
    class_lookup[list(b" \t\v\f\r")], class_lookup[ord("\n")] = BLANK, LINE_FEED
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    is_continuation[offsets] = False
    return np.where(is_continuation[1:], np.uint8(INNER), class_lookup[data])
