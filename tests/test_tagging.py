import json
from random import Random

import pytest

from firmroll.errors import DictionaryError
from firmroll.operators import tagging
from firmroll.operators.dictionary import (
    BroadcastDictionary,
    Dictionary,
    JoinedDictionary,
)
from firmroll.operators.rules import prepare_rules, scan_rules
from firmroll.plans.tagging import dictionary_rules
from firmroll.session import MAX_DICTIONARY_BYTES
from firmroll.sources.dictionaries import load_dictionary
from tests.awkward import DICTIONARIES
from tests.support import TERMS_SCHEMA, assert_same_rows, make_df, collect_sorted_tuples

COMPANIES_SCHEMA = (
    "id int, business_name string, business_activity string, sector string"
)


def load_rules(spark, *bodies: object):
    texts = [body if isinstance(body, str) else json.dumps(body) for body in bodies]
    files_df = make_df(
        spark, "keyword_dictionaries", [(str(n), text) for n, text in enumerate(texts)]
    )
    return prepare_rules(scan_rules(files_df))


def collect_labels(spark, dictionary, companies, **options) -> list:
    df = make_df(
        spark, COMPANIES_SCHEMA, [(n, *fields) for n, fields in enumerate(companies)]
    )
    tagged_df = tagging.tag_rows(df, dictionary, **options).select("id", "keywords")
    return [keywords for _, keywords in sorted(collect_sorted_tuples(tagged_df))]


@pytest.fixture
def files(tmp_path):
    for country, body in DICTIONARIES:
        (tmp_path / f"{country}.json").write_text(body, encoding="utf-8")
    return str(tmp_path)


def test_min_hits_is_coerced_to_positive_int(spark):
    coerced_to_one = [None, 0, -3, True, False, "x", "2.7", "", [2], {"n": 2}, 0.5]
    cases = [(value, 1) for value in coerced_to_one] + [
        (value, 2) for value in (2, 2.7, "2", " +2 ")
    ]
    cases.append((10**30, 2**31 - 1))
    rules = [{"keyword": "k", "terms": ["t"], "minHits": value} for value, _ in cases]
    expected = [(position, min_hits) for position, (_, min_hits) in enumerate(cases)]
    assert_same_rows(load_rules(spark, rules).select("rule_pos", "min_hits"), expected)


def test_terms_are_normalized_and_invalid_rules_do_not_shift_positions(spark):
    terms = [
        "Café",
        "cafe",
        " ",
        None,
        "-",
        0,
        0.0,
        False,
        5,
        "0",
        True,
        1.5,
        2.0,
        ["x"],
        {"y": 1},
    ]
    invalid_rules = [
        {"terms": ["t"]},
        {"keyword": None, "terms": ["t"]},
        {"keyword": "--", "terms": ["t"]},
        {"keyword": "k"},
        *({"keyword": "k", "terms": value} for value in (None, [], [" "], "text", 5)),
        *({"keyword": value, "terms": ["t"]} for value in (["k"], {"k": 1})),
        '{"keyword": "k", "terms": ["t"]}',
        "text",
        None,
    ]
    result = load_rules(
        spark, [*invalid_rules, {"keyword": " Lock & Key", "terms": terms}]
    )
    assert collect_sorted_tuples(result) == [
        ("0", 14, "lock_and_key", ["cafe", "5", "0", "true", "1 5", "2 0"], 1)
    ]


def test_rules_are_parsed_only_from_fully_valid_json(spark):
    rule = '{"keyword": "old", "keyword": "k", "terms": ["t"]}'
    valid = [f"[{rule}]", f' {{"notes": {{"rules": 1}}, "rules": [{rule}]}}\n']
    invalid = [f"[{rule}", f"[{rule}] x", f"[{rule}][]", f"[{rule},]", rule, "", "null"]
    invalid += [f'{{"rules": [{rule}], "notes": ', f"[{rule}]".replace('"', "'")]
    invalid += [
        f'{{"rules": [{rule}]}}{suffix}'
        for suffix in (', "notes": "x"', ", 1", ", 1]", "}")
    ]
    result = load_rules(spark, *valid, *invalid).select("country_code", "keyword")
    assert collect_sorted_tuples(result) == [("0", "k"), ("1", "k")]


def test_rules_from_json_files_match_rules_from_table(spark, files, awkward):
    assert_same_rows(dictionary_rules(spark, files), dictionary_rules(spark, awkward))
    assert {
        rule[0] for rule in collect_sorted_tuples(dictionary_rules(spark, files, "EN"))
    } == {"en"}


def test_dictionary_is_selected_by_country_unless_path_is_given(spark, files):
    def load_country_code(**options) -> str:
        return load_dictionary(spark, files, **options).terms.first().country_code

    assert load_country_code() == "sk"
    assert load_country_code(country=" EN\t") == "en"
    assert load_country_code(country="en", path=f"{files}/sk_next.json") == "sk_next"


@pytest.mark.parametrize(
    ("country", "cause"),
    [("zz", "not found"), ("xb", "not valid JSON"), ("xa", "no usable rule")],
)
def test_missing_or_invalid_dictionary_raises_descriptive_error(
    spark, files, country, cause
):
    with pytest.raises(DictionaryError, match=cause):
        dictionary_rules(spark, files, country)
    with pytest.raises(DictionaryError, match=cause):
        load_dictionary(spark, path=f"{files}/{country}.json")


def test_dictionary_with_trailing_content_is_rejected(spark, tmp_path):
    (tmp_path / "sk.json").write_text(
        '{"rules": [{"keyword": "a", "terms": ["b"]}]}, "notes": "x"'
    )
    with pytest.raises(DictionaryError, match="not valid JSON"):
        load_dictionary(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("limit", "kind"), [(10**6, BroadcastDictionary), (10, JoinedDictionary)]
)
def test_tagging_examples(spark, configure, files, limit, kind):
    configure(MAX_DICTIONARY_BYTES, limit)
    dictionary = load_dictionary(spark, files)
    assert isinstance(dictionary, kind)
    ties_in_rule_order = ["retail", "food_and_drink", "logistics", "lodging"]
    cases = {
        (
            "Kaviareň & Bar",
            "Nákladná doprava; Ubytovanie",
            "Maloobchod",
        ): ties_in_rule_order,
        ("Hotel", "Shopping center"): ["retail", "lodging"],
        ("Obchod shop", "Nákladná doprava"): ["logistics", "retail"],
        ("Lekáreň",): ["health", "pharmacy"],
        ("Ochrana osôb",): ["staffing"],
        ("Médiá",): ["media", "metals"],
        ("Real", "Estate"): ["real_estate"],
        ("Estate Real", "ESTATE-REAL"): [],
        ("Správa nehnuteľností",): ["real_estate", "facility"],
        ("bolt bolt",): [],
        ("bolt gear",): ["hardware"],
        (" -/- ", None, ""): [],
        (None, "x " * 20_000 + "hotel"): ["lodging"],
    }
    assert collect_labels(spark, dictionary, cases) == list(cases.values())


def test_limit_applies_to_distinct_labels_and_is_clamped_between_1_and_100(spark):
    terms = make_df(
        spark, TERMS_SCHEMA, [(n, f"label {n // 2}", 1, "x") for n in range(300)]
    )
    dictionary = Dictionary.of(terms)
    for limit, expected_count in [(-1, 1), (2, 2), (500, 100)]:
        expected = [f"label {n}" for n in range(expected_count)]
        assert collect_labels(spark, dictionary, [("x",)], limit=limit) == [expected]
    assert len(collect_labels(spark, dictionary, [("x",)])[0]) == 30


@pytest.mark.parametrize("kind", [BroadcastDictionary, JoinedDictionary])
def test_dictionary_find_matches_brute_force_substring_search(spark, kind):
    rng = Random(1)

    def make_random_text(max_length: int) -> str:
        return " ".join(
            "".join(rng.choices("aab%🐝 ", k=rng.randint(0, max_length))).split()
        )

    terms = sorted({make_random_text(7) for _ in range(150)} - {""})
    texts = [make_random_text(40) for _ in range(100)] * 2 + [None]
    dictionary = kind(
        make_df(spark, TERMS_SCHEMA, [(0, "k", 1, term) for term in terms])
    )
    result = dictionary.find(make_df(spark, "text string", zip(texts)), "text")
    assert_same_rows(
        result, [(t, [term for term in terms if term in (t or "")]) for t in texts]
    )
