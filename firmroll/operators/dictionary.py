"""Dictionary term matching on normalized text.

A term matches wherever it occurs as a literal substring, even inside a word. Two strategies avoid
a cross join of terms and texts: a broadcast automaton and an equi-join. Both give the same result,
and the choice depends on the dictionary's measured size.
"""

from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from firmroll.functions.lists import array_or_empty
from firmroll.operators.skew import skew_join
from firmroll.session import get_max_dictionary_bytes
from firmroll.sources.scratch import materialize

DEFAULT_COUNTRY = "sk"


class Dictionary(ABC):
    """Base class for a set of rules prepared for term matching.

    ``terms`` has one row per rule and ``term``. Its other columns identify the rule and include
    ``rule_pos``, ``keyword`` and ``min_hits``.
    """

    def __init__(self, terms: DataFrame):
        self.terms = terms
        self.rule_columns = [name for name in terms.columns if name != "term"]

    @staticmethod
    def of(terms: DataFrame) -> "Dictionary":
        """Create a dictionary, choosing the matching strategy by the byte size of ``terms``."""
        terms = materialize(terms)
        size_bytes = (
            terms.agg(F.sum(F.octet_length(F.concat("keyword", "term")))).first()[0]
            or 0
        )
        if size_bytes <= get_max_dictionary_bytes(terms.sparkSession):
            return BroadcastDictionary(terms)
        return JoinedDictionary(terms)

    @abstractmethod
    def is_empty(self) -> bool:
        """Return True if the dictionary has no rules."""

    @abstractmethod
    def find(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``found``, the distinct terms that occur in ``text_col``."""

    @abstractmethod
    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``scores``: each rule with terms in ``text_col``, and their count as ``hits``."""


class BroadcastDictionary(Dictionary):
    """A small dictionary, broadcast as an automaton (Aho and Corasick, 1975).

    Each text is scanned once regardless of the number of terms, with no shuffle. The caller must
    check that ``terms`` is small enough to collect and broadcast.
    """

    def __init__(self, terms: DataFrame):
        spark = terms.sparkSession
        table = terms.toArrow()
        super().__init__(spark.createDataFrame(table, terms.schema))
        rules_by_term = defaultdict(list)
        for row in table.to_pylist():
            term = row.pop("term")
            rules_by_term[term].append(tuple(row.values()))
        automaton = ahocorasick.Automaton()
        for term in rules_by_term:
            automaton.add_word(term, term)
        automaton.make_automaton()
        self._is_empty = not rules_by_term
        self._shared = spark.sparkContext.broadcast((automaton, dict(rules_by_term)))

    def is_empty(self) -> bool:
        return self._is_empty

    def find(self, df: DataFrame, text_col: str) -> DataFrame:
        return self._scan(
            df, text_col, "found", StringType(), lambda terms, _: sorted(terms)
        )

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        def count_hits(terms: set[str], rules_by_term: dict) -> list[tuple]:
            hits = Counter([rule for term in terms for rule in rules_by_term[term]])
            return sorted([(*rule, count) for rule, count in hits.items()])

        rule_fields = [self.terms.schema[name] for name in self.rule_columns]
        score_type = StructType(
            [*rule_fields, StructField("hits", IntegerType())]
        ).toNullable()
        return self._scan(df, text_col, "scores", score_type, count_hits)

    def _scan(
        self,
        df: DataFrame,
        text_col: str,
        output_col: str,
        element_type,
        build_result: Callable,
    ) -> DataFrame:
        """Add an array column by applying ``build_result`` to the terms matched in each text."""
        if self._is_empty:
            return df.withColumn(output_col, F.array().cast(ArrayType(element_type)))
        broadcast = self._shared
        arrow_type = to_arrow_type(ArrayType(element_type))

        @F.arrow_udf(ArrayType(element_type))
        def scan_texts(texts: pa.Array) -> pa.Array:
            automaton, rules_by_term = broadcast.value
            matches = (
                {term for _, term in automaton.iter(text or "")}
                for text in texts.to_pylist()
            )
            return pa.array(
                [build_result(terms, rules_by_term) for terms in matches], arrow_type
            )

        # Mark the UDF nondeterministic so the optimizer does not rerun it for each downstream filter.
        return df.withColumn(output_col, scan_texts.asNondeterministic()(text_col))


class JoinedDictionary(Dictionary):
    """A dictionary of any size, matched by an equi-join.

    Each text is split into phrases (word n-grams), one starting at each word, where n is the
    maximum word count of any term. The phrases are deduplicated, and their substrings that start in
    the first word and have the length of some term are joined to the terms.
    """

    def is_empty(self) -> bool:
        return self.terms.isEmpty()

    def find(self, df: DataFrame, text_col: str) -> DataFrame:
        keyed = self._keyed(df, text_col)
        return self._attach(
            keyed, self._matches(keyed, text_col), F.col("term"), "found"
        )

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        keyed = self._keyed(df, text_col)
        hits = (
            skew_join(self._matches(keyed, text_col), self.terms, ["term"])
            .groupBy("_text_id", *self.rule_columns)
            .agg(F.count("*").cast("int").alias("hits"))
        )
        return self._attach(keyed, hits, F.struct(*self.rule_columns, "hits"), "scores")

    @cached_property
    def _term_shapes(self) -> tuple[list[int], int]:
        """The sorted distinct term lengths and the maximum word count of any term."""
        lengths, max_words = self.terms.agg(
            F.collect_set(F.length("term")), F.max(F.size(F.split("term", " ")))
        ).first()
        return sorted(lengths), max_words or 1

    @staticmethod
    def _keyed(df: DataFrame, text_col: str) -> DataFrame:
        return materialize(df.withColumn("_text_id", F.unhex(F.sha2(text_col, 256))))

    def _matches(self, keyed: DataFrame, text_col: str) -> DataFrame:
        """Return the distinct matching (``_text_id``, ``term``) pairs."""
        lengths, max_words = self._term_shapes
        phrases = F.transform(
            "words", lambda _, i: F.array_join(F.slice("words", i + 1, max_words), " ")
        )
        occurrences = (
            keyed.select("_text_id", text_col)
            .distinct()
            .select("_text_id", F.split(text_col, " ").alias("words"))
            .select("_text_id", F.explode(F.array_distinct(phrases)).alias("phrase"))
        )
        starts = F.sequence(F.lit(1), F.length(F.substring_index("phrase", " ", 1)))
        substrings = (
            occurrences.select("phrase")
            .distinct()
            .withColumn("start", F.explode(starts))
            .withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
            .where("start + length - 1 <= length(phrase)")
            .selectExpr("phrase", "substring(phrase, start, length) AS term")
        )
        phrase_terms = skew_join(
            substrings, self.terms.select("term"), ["term"], "left_semi"
        )
        return (
            skew_join(occurrences, phrase_terms.distinct(), ["phrase"])
            .drop("phrase")
            .distinct()
        )

    @staticmethod
    def _attach(
        keyed: DataFrame, results: DataFrame, element, output_col: str
    ) -> DataFrame:
        """Join each text's results back to its rows as an array, bounded in size by text length."""
        aggregated = results.groupBy("_text_id").agg(
            F.sort_array(F.collect_list(element)).alias(output_col)
        )
        joined = skew_join(keyed, aggregated, ["_text_id"], "left")
        return joined.withColumn(output_col, array_or_empty(output_col)).drop(
            "_text_id"
        )
