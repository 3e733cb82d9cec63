"""Text templates: lowercase tokens with typed placeholders for numbers, names and units.

A slot can span consecutive tokens, so "twenty-five" is one number, "Mary Ann" is one name, and
"$15" and "12 dollars" are each one amount. Any capitalised word counts as a name, even at the start
of a sentence, so that a passage has the same template regardless of its position.

Implemented entirely with built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.llm.rows import UNSPACED_SCRIPT_RANGES

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
AMOUNT = "<amount>"
PRONOUN = "<pronoun>"

# Scripts written without spaces are tokenized per character; other letters are grouped into words.
LETTER_PATTERN = rf"[a-zA-Z[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]]"
# A slot never spans one of these delimiters.
CLAUSE_DELIMITERS = ".,;:!?\n"
TOKEN_PATTERN = rf"({LETTER_PATTERN}++|[0-9]+(?:[.,/:][0-9]+)*+|[\p{{N}}\p{{Sc}}%°{UNSPACED_SCRIPT_RANGES}])[ {CLAUSE_DELIMITERS}]?"
CAPITALISED_PATTERN = (
    rf"\p{{Lu}}(?<!{LETTER_PATTERN}.)(?={LETTER_PATTERN}*?\p{{Ll}}){LETTER_PATTERN}*+"
)

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion half dozen
""".split()
# Units of currency, percentage, length, mass, volume, time, speed and temperature.
UNITS = """
    $ € £ ¥ cent cents dollar dollars euro euros pound pounds yen % percent
    mm cm m km millimeters centimeters centimetres meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz lb lbs ton tons tonnes
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph ° degree degrees celsius fahrenheit
""".split()
# Pronouns that vary with a name. They are not slots, because "her" maps to both "him" and "his".
PRONOUNS = "he she him her his hers himself herself".split()


def build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``tokens`` and their ``kinds``, emitting two ``template`` rows each.

    The ``plain`` template contains the literal tokens; the other uses placeholders. Entry n of a
    template covers the zero-based, half-open token range from ``bounds[n]`` to ``bounds[n + 1]``.
    """
    raw_tokens, tokens, kinds, bounds = map(
        F.col, ["written", "tokens", "kinds", "bounds"]
    )

    def classify_token(raw_token: Column, token: Column) -> Column:
        unit_or_pronoun = F.when(token.isin(UNITS), UNIT).when(
            token.isin(PRONOUNS), PRONOUN
        )
        return (
            F.when(_is_slot_token(token), unit_or_pronoun.otherwise(NUMBER))
            .when(raw_token.rlike(CAPITALISED_PATTERN), NAME)
            .otherwise(token)
        )

    def get_entry_start(kind: Column, index: Column) -> Column:
        """Return the token's index, or -1 if it continues the previous slot."""
        prev_kind = F.get(kinds, index - 1)
        both_amounts = kind.isin(NUMBER, UNIT) & prev_kind.isin(NUMBER, UNIT)
        is_compatible = both_amounts | (kind == NAME) & (prev_kind == NAME)
        starts_clause = F.lit(CLAUSE_DELIMITERS).contains(
            F.right(F.get(raw_tokens, index - 1), F.lit(1))
        )
        return (
            F.when(~is_placeholder(kind), index)
            .when(is_compatible & ~starts_clause, -1)
            .otherwise(index)
        )

    def build_entry(start: Column, index: Column) -> Column:
        length = bounds[index + 1] - start
        is_mixed = (length > 1) & (
            F.size(F.array_distinct(F.slice(kinds, start + 1, length))) > 1
        )
        return F.when(is_mixed, AMOUNT).otherwise(kinds[start])

    def build_variant(is_plain: bool, template: Column, entry_bounds: Column) -> Column:
        fields = {
            "plain": F.lit(is_plain),
            "template": template,
            "bounds": entry_bounds,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    token_bounds = F.sequence(F.lit(0), F.size(tokens))
    starts = F.array_remove(F.transform(kinds, get_entry_start), -1)
    entries = F.transform(F.slice(bounds, 1, F.size(bounds) - 1), build_entry)
    variants = F.array(
        build_variant(True, tokens, token_bounds), build_variant(False, entries, bounds)
    )
    return (
        texts.withColumn("text", F.nvl("text", F.lit("")))
        .withColumn("written", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0))
        .withColumn("tokens", tokenize(F.col("text")))
        .withColumn("kinds", F.zip_with(raw_tokens, tokens, classify_token))
        .withColumn("bounds", F.concat(starts, F.array(F.size(tokens))))
        .select(*texts.drop("text").columns, tokens, kinds, F.inline(variants))
    )


def tokenize(text: Column) -> Column:
    """Split a text into lowercase words, numbers and symbols, dropping punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 1)


def extract_literal_tokens(text: Column) -> Column:
    """Return the tokens not replaced by placeholders. Much cheaper than building the template."""
    without_names = F.regexp_replace(text, CAPITALISED_PATTERN, PRONOUNS[0])
    return F.filter(tokenize(without_names), lambda token: ~_is_slot_token(token))


def is_placeholder(entry: Column) -> Column:
    """Return whether a template entry is a placeholder rather than a literal token."""
    return entry.startswith("<")


def window_hash() -> Column:
    """Hash the window of ``length`` template entries beginning at the one-based index ``start``."""
    return F.xxhash64("plain", F.slice("template", "start", "length"))


def window_content() -> Column:
    """Return a window's entries and their tokens, from ``first`` up to but excluding ``end``."""
    first = F.expr("bounds[start - 1]")
    end = F.expr("bounds[start + length - 1]")
    return F.struct(
        "start",
        first.alias("first"),
        end.alias("end"),
        F.slice("template", "start", "length").alias("template"),
        F.slice("bounds", "start", F.col("length") + 1).alias("bounds"),
        *(
            F.slice(name, first + 1, end - first).alias(name)
            for name in ("tokens", "kinds")
        ),
    )


def slot_values(window: Column) -> Column:
    """Return a window's slot values in order. An amount yields its number, then its unit."""
    bounds = window["bounds"]

    def get_entry_values(_: Column, index: Column) -> Column:
        positions = F.sequence(
            bounds[index] - bounds[0], bounds[index + 1] - bounds[0] - 1
        )

        def concat_tokens(kind: str) -> Column:
            matching = F.filter(positions, lambda pos: window["kinds"][pos] == kind)
            return F.array_join(
                F.transform(matching, lambda pos: window["tokens"][pos]), " "
            )

        return F.array_remove(F.array(*map(concat_tokens, (NUMBER, UNIT, NAME))), "")

    return F.flatten(F.transform(window["template"], get_entry_values))


def _is_slot_token(token: Column) -> Column:
    """Return whether a token is a number, a unit or a pronoun."""
    return (token < ":") & (token >= "0") | token.isin(NUMBER_WORDS + UNITS + PRONOUNS)
