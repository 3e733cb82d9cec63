import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmroll.functions.companies import normalize_email, normalize_phone
from firmroll.functions.lists import clean_strings, slugify_labels
from firmroll.functions.text import (
    PUNCTUATION,
    WHITE_SPACE,
    normalize_text,
    trigrams,
    trim_white_space,
)
from tests.support import make_df, collect_sorted_tuples


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, f"position int, value {data_type}", enumerate(values))
    results = collect_sorted_tuples(df.select("position", column_fn(F.col("value"))))
    return [result for _, result in sorted(results)]


def reference_fold_text(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    marks = {
        ord(char): None for char in decomposed if unicodedata.category(char) == "Mn"
    }
    tokens = re.findall(
        rf"&|[^&\s{re.escape(PUNCTUATION)}]+", decomposed.translate(marks).lower()
    )
    return " ".join("and" if token == "&" else token for token in tokens)


def test_normalize_text_examples(spark):
    cases = {
        None: "",
        " -/- ": "",
        "Ľudské  ZDROJE": "ludske zdroje",
        "Kaviareň & Bar, s.r.o.": "kaviaren and bar s r o",
        "Kaviaren\u030c": "kaviaren",
        "R&D": "r and d",
        "O'Neil (a+b)": "o neil a b",
        "a_b #1 @x 5% *": "a_b #1 @x 5% *",
        "„Alfa“ – s.r.o.": "„alfa“ – s r o",
        "Łódź Straße Ørn": "łodz straße ørn",
        "a\u00a0b\tc\u001fd\u200be": "a b c d\u200be",
        "İSTANBUL ΟΔΌΣ": "istanbul οδος",
    }
    assert evaluate(spark, normalize_text, cases) == list(cases.values())


def test_separators_are_19_punctuation_and_29_whitespace_characters(spark):
    assert (len(set(PUNCTUATION)), len(WHITE_SPACE)) == (19, 29)
    texts = [f"{char}a{char}{char}b{char}" for char in PUNCTUATION + WHITE_SPACE]
    assert set(evaluate(spark, normalize_text, texts)) == {"a b"}
    assert evaluate(spark, trim_white_space, [f"{WHITE_SPACE}a\tb{WHITE_SPACE}"]) == [
        "a\tb"
    ]


# Java and Python use different Unicode versions, so compare only characters stable since Unicode 3.2.
STABLE_UNICODE_CHARS = [
    char
    for char in map(chr, range(0x20000))
    if unicodedata.ucd_3_2_0.category(char)
    == unicodedata.category(char)
    not in ("Cn", "Cs")
]


def test_normalize_text_matches_reference_for_all_stable_unicode_chars(spark):
    texts = [
        " ".join(STABLE_UNICODE_CHARS[start : start + 50])
        for start in range(0, len(STABLE_UNICODE_CHARS), 50)
    ]
    assert evaluate(spark, normalize_text, texts) == list(
        map(reference_fold_text, texts)
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(f"aZžŽłİ한é\u0301\u030c&_🐝{PUNCTUATION}{WHITE_SPACE}"), min_size=40
    )
)
def test_normalize_text_is_idempotent_and_ignores_unicode_normalization_form(
    spark, texts
):
    normalized = evaluate(spark, normalize_text, texts)
    assert normalized == list(map(reference_fold_text, texts))
    composed = [unicodedata.normalize("NFC", text) for text in texts]
    assert (
        evaluate(spark, normalize_text, normalized + composed)
        == normalized + normalized
    )


def test_list_cleaning_preserves_order(spark):
    lists = [None, [], [" b\u00a0", None, "a", "", "b", "B", "a  a"]]
    lists.append(["Lock & Key", "lock_and_key"])
    assert evaluate(spark, clean_strings, lists[:3], "array<string>") == [
        [],
        [],
        ["b", "a", "B", "a  a"],
    ]
    assert evaluate(spark, slugify_labels, lists, "array<string>") == [
        [],
        [],
        ["b", "a", "a_a"],
        ["lock_and_key"],
    ]


def test_trigrams_count_code_points(spark):
    texts = ["", "ab", "a🐝b", "aaaa b"]
    assert evaluate(spark, trigrams, texts) == [[], [], ["a🐝b"], ["aaa", "aa ", "a b"]]


def test_invalid_contacts_normalize_to_null(spark):
    # These contacts are synthetic test data.
    emails = [" A@Firm.example\t", "n/a", None]
    phones = ["+999 (0) 12-345", "1234 5678", None]
    assert evaluate(spark, normalize_email, emails) == ["a@firm.example", None, None]
    assert evaluate(spark, normalize_phone, phones) == ["999012345", None, None]
