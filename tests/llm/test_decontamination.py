"""Tests for benchmark decontamination. All benchmark questions here are synthetic."""

from collections import defaultdict
from itertools import groupby
from random import Random

import pytest
import regex

from firmroll.llm import queries
from firmroll.llm.decontamination import find_leaks, flag_leaks, index_benchmark
from firmroll.llm.templates import NUMBER_WORDS, PRONOUNS, UNITS
from tests.llm.support import (
    assert_native,
    documents,
    collect_and_check_passthrough,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_explain_output,
    make_df,
    read_rows,
    get_sample_folder,
)

BENCHMARK_SCHEMA = "item_id long, text string"
WALKING_TEMPLATE = (
    "{} walks {} {} every morning, and {} walks {} {} more than {}. "
    "How far does {} walk in a whole week?"
)
SHOPPING_TEMPLATE = "{} buys {} apples at the market and pays {} for all of them. What does {} pay for each?"
QUESTION = WALKING_TEMPLATE.format("Tom", 3, "miles", "Ann", 2, "miles", "Tom", "Ann")
SHORT_QUESTION = "Which river runs through the old capital?"
CHINESE_QUESTION = "小明有五个苹果，他给了小红两个，请问小明还剩下几个苹果？"
INSTRUCTION = (
    "read the question below with care and then put down the one that you think is best"
)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, SHORT_QUESTION),
    (3, "Who wrote Moby Dick?"),
    (4, " ".join(map(str, range(20)))),
    (5, SHOPPING_TEMPLATE.format("Ann", 5, "12 dollars", "Ann")),
    (6, CHINESE_QUESTION),
]


def parse_template(text: str, verbatim: bool) -> list[tuple[str, list[str]]]:
    """Parse a text into (template token, slot values) pairs."""
    tokens, clause_id = [], 0
    for word, delimiter in regex.findall(
        r"(\p{L}+|\d+(?:[.,/:]\d+)*|[$%])([.,;:!?\n]?)", text
    ):
        token, is_name = word.lower(), word[0].isupper() and not word.isupper()
        lexicons = {"<number>": NUMBER_WORDS, "<unit>": UNITS, "<pronoun>": PRONOUNS}
        default_kind = (
            "<number>" if token[0].isdigit() else "<name>" if is_name else token
        )
        kind = (
            token
            if verbatim
            else next((k for k in lexicons if token in lexicons[k]), default_kind)
        )
        group_key = {"<number>": "amount", "<unit>": "amount", "<name>": "name"}.get(
            kind, len(tokens)
        )
        tokens.append(((clause_id, group_key), kind, token))
        clause_id += bool(delimiter)
    entries = []
    for _, members in groupby(tokens, lambda token: token[0]):
        values = defaultdict(list)
        for _, kind, token in members:
            values[kind].append(token)
        slots = [
            " ".join(values[k]) for k in ("<number>", "<unit>", "<name>") if k in values
        ]
        entries.append(("<amount>" if len(values) > 1 else kind, slots))
    return entries


def find_distinctive_offsets(
    template: tuple, templates: set[tuple], length: int
) -> list[int]:
    def count_matching_templates(window: tuple) -> int:
        candidates = (other for other in templates if min(len(other), 13) == length)
        return sum(
            any(other[n : n + length] == window for n in range(len(other)))
            for other in candidates
        )

    window_freqs = [
        count_matching_templates(template[n : n + length])
        for n in range(len(template) - length + 1)
    ]
    max_freqs = [
        max(window_freqs[max(n - length + 1, 0) : n + 1]) for n in range(len(template))
    ]
    rare_counts = [
        max_freqs[n : n + length].count(min(max_freqs))
        for n in range(len(window_freqs))
    ]
    return [
        n
        for n, count in enumerate(rare_counts)
        if 2 * count >= length or count == max(rare_counts)
    ]


def find_leaks_brute_force(texts: list[str], items: list[str]) -> set[tuple[int, int]]:
    """Find leaks by comparing every benchmark item with every text at every offset."""
    leaks = set()
    for verbatim, convert_case in [(True, str), (False, str), (False, str.lower)]:
        parsed_items = [
            tuple(zip(*parse_template(convert_case(item), verbatim))) for item in items
        ]
        parsed_docs = [tuple(zip(*parse_template(text, verbatim))) for text in texts]
        for item_id, (item_template, item_slots) in enumerate(parsed_items):
            length = min(len(item_template), 13)
            offsets = [
                n
                for n in find_distinctive_offsets(
                    item_template, {other for other, _ in parsed_items}, length
                )
                if verbatim
                or sum(entry[0] != "<" for entry in item_template[n : n + length]) >= 5
            ]
            for doc_id, (doc_template, doc_slots) in enumerate(parsed_docs):
                alignments = defaultdict(set)
                for n, pos in (
                    (n, pos) for n in offsets for pos in range(len(doc_template))
                ):
                    if (
                        doc_template[pos : pos + length]
                        == item_template[n : n + length]
                    ):
                        alignments[pos - n].update(
                            *map(zip, item_slots[n : n + length], doc_slots[pos:])
                        )
                for slot_pairs in alignments.values():
                    if all(
                        len(set(side)) >= 0.8 * len(slot_pairs)
                        for side in zip(*slot_pairs)
                    ):
                        leaks.add((doc_id, item_id))
    return leaks


@pytest.mark.parametrize("max_broadcast_windows", [0, 10**6])
def test_detects_copies_and_consistent_variants(spark, max_broadcast_windows):
    cases = {
        QUESTION: [(1, False)],
        QUESTION.upper(): [(1, False)],
        QUESTION.title(): [(1, False)],
        QUESTION.lower().replace(" ", " ,\n"): [(1, False)],
        QUESTION.upper().replace("3", "8"): [(1, True)],
        " ".join(QUESTION.split()[3:18]): [(1, False)],
        WALKING_TEMPLATE.format(
            "Éva", "1,200.5", "km", "Li", "ten", "km", "Éva", "Li"
        ): [(1, True)],
        WALKING_TEMPLATE.format("Tom", 3, "miles", "Ann", 2, "miles", "Tom", "Bob"): [
            (1, True)
        ],
        # Inconsistent substitutions: names and units do not repeat as they do in the question.
        WALKING_TEMPLATE.format("Eva", 7, "km", "Li", 9, "feet", "Omar", "Zoe"): [],
        WALKING_TEMPLATE.format("Eva", 7, "km", "Eva", 7, "km", "Eva", "Eva"): [],
        " ".join(QUESTION.split()[:12]): [],
        QUESTION.replace("walk", "swim"): [],
        SHORT_QUESTION: [(2, False)],
        "who wrote Moby-Dick": [(3, False)],
        "Who wrote Hamlet?": [],
        BENCHMARK_ITEMS[3][1]: [(4, False)],
        " ".join(map(str, range(100, 140))): [],
        SHOPPING_TEMPLATE.format("Ann", 5, "$15", "Ann"): [(5, True)],
        SHOPPING_TEMPLATE.format(
            "Mary Lee", "twenty-five", "forty-two euros", "Mary Lee"
        ): [(5, True)],
        f"今天的题目是{CHINESE_QUESTION}答案是三个": [(6, False)],
    }
    random = Random(1)
    texts = [
        f"{make_prose(random, 30)} {case} {make_prose(random, 30)}" for case in cases
    ]
    docs = documents(spark, enumerate(texts))
    index = index_benchmark(make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
    leaks = collect_dicts(
        find_leaks(docs, index, max_broadcast_windows=max_broadcast_windows)
    )
    for n, expected in enumerate(cases.values()):
        assert [
            (r["item_id"], r["reparameterised"]) for r in leaks if r["doc_id"] == n
        ] == expected
    rows = collect_dicts(flag_leaks(docs, index).orderBy("doc_id"))
    assert [row["contaminated"] for row in rows] == list(map(bool, cases.values()))
    assert (rows[0]["leak"]["start"], rows[0]["leak"]["end"]) == (30, 53)
    assert [leak["n_tokens"] for leak in leaks if leak["item_id"] == 3] == [4]


def test_ignores_shared_instruction_and_deduplicates_items(spark):
    random = Random(1)
    items = [
        f"{INSTRUCTION} {make_prose(random, random.randint(8, 20))}" for _ in range(200)
    ]
    items += items[:1] * 50
    texts = [
        f"{make_prose(random, 9)} {INSTRUCTION} {make_prose(random, 9)}"
        for _ in range(200)
    ]
    index = index_benchmark(make_df(spark, BENCHMARK_SCHEMA, enumerate(items)))
    leaks = find_leaks(documents(spark, enumerate(items[:200] + texts)), index)
    expected = [(n, n, 1 if n else 51) for n in range(200)]
    assert_same_rows(leaks.select("doc_id", "item_id", "n_items"), expected)
    members = index.members.join(leaks.filter("doc_id = 0"), "evidence", "left_semi")
    assert_same_rows(members.select("item_id"), list(zip([0, *range(200, 250)])))


def test_find_leaks_matches_brute_force(spark):
    random = Random(2)
    slot_values = {
        "name": ["Tom", "Ann Lee", "Li", "Éva", "Omar", "Zoe"],
        "number": ["3", "4.5", "twenty-five", "ten", "7"],
        "amount": ["$15", "12 dollars", "two km", "40%"],
    }

    def fill_template(template: list[str], resample_rate: float) -> str:
        bindings, words = {}, []
        for word in template:
            if word[:-1] in slot_values and (
                word not in bindings or random.random() < resample_rate
            ):
                bindings[word] = random.choice(slot_values[word[:-1]])
            words.append(bindings.get(word, word))
        return " ".join(words)

    def pick_word_or_slot(word: str) -> str:
        slot = f"{random.choice(list(slot_values))}{random.randint(1, 2)}"
        return slot if random.random() < 0.3 else word

    templates = [
        list(map(pick_word_or_slot, make_prose(random, n).split()))
        for n in range(3, 33)
    ]
    templates = [
        INSTRUCTION.split() * (n % 3 == 0) + template
        for n, template in enumerate(templates)
    ]
    items = [fill_template(template, 0) for template in templates]
    texts = []
    for n in random.choices(range(len(templates)), k=240):
        excerpt = random.choice(
            [items[n], fill_template(templates[n], 0), fill_template(templates[n], 1)]
        ).split()
        excerpt = " ".join(excerpt[: random.choice([12, 20, None, None])])
        convert_case = random.choice([str, str, str, str.upper, str.title])
        texts.append(
            f"{make_prose(random, 5)} {convert_case(excerpt)} {make_prose(random, 5)}"
        )
    expected = find_leaks_brute_force(texts, items)
    assert 60 < len(expected) < 180
    index = index_benchmark(make_df(spark, BENCHMARK_SCHEMA, enumerate(items)))
    leaks = find_leaks(documents(spark, enumerate(texts)), index)
    assert_same_rows(leaks.select("doc_id", "item_id"), list(expected))


def test_handles_edge_case_rows(spark):
    texts = {doc_id: text for doc_id, text, *_ in make_edge_case_rows()}
    suffix = " ".join(texts[6].split()[-20:])
    items = [
        (1, texts[8]),
        (1, texts[8]),
        (None, suffix),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()),
        "leak",
        "contaminated",
        "tokens",
        "plain",
    )
    index = index_benchmark(
        with_conflicting_columns(make_df(spark, BENCHMARK_SCHEMA, items), "doc_id")
    )
    for row in collect_and_check_passthrough(
        flag_leaks(docs, index), len(make_edge_case_rows())
    ):
        expected = {texts[8]: [1], texts[6]: [None]}.get(row["text"], [])
        assert [row["leak"]["item_id"] for _ in range(row["n_leaks"])] == expected
    empty_index = index_benchmark(make_df(spark, BENCHMARK_SCHEMA, []))
    assert flag_leaks(docs, empty_index).filter("contaminated").isEmpty()
    assert flag_leaks(documents(spark, []), index).isEmpty()


def test_detects_every_sample_item_in_title_case(spark):
    folder = get_sample_folder("sf0.01")
    items = [
        (item["item_id"], item["text"].title())
        for item in read_rows(folder, "benchmark")
    ]
    index = index_benchmark(queries.read_corpus_table(spark, folder, "benchmark"))
    leaks = find_leaks(documents(spark, items), index)
    assert_same_rows(
        leaks.select("doc_id", "item_id"), [(item_id, item_id) for item_id, _ in items]
    )


def test_benchmark_leaks_detects_quoted_items_without_python_udfs(spark, written):
    def extract_ngrams(text: str) -> set[tuple]:
        words = text.split()
        return set(zip(*(words[offset:] for offset in range(13))))

    folder = get_sample_folder("sf0.01")
    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_rows(folder, "benchmark"))
    )
    docs = read_rows(folder, "documents")
    expected = {
        doc["doc_id"]: bool(benchmark_ngrams & extract_ngrams(doc["text"]))
        for doc in docs
    }
    leaks = queries.benchmark_leaks(spark, folder)
    assert {
        row["doc_id"]: row["contaminated"] for row in collect_dicts(leaks)
    } == expected
    assert any(expected.values())
    assert_native(get_explain_output(leaks), *written)
    for plan in written[-2:]:
        tokenize_calls = regex.findall(r"regexp_extract_all\([\w(]+", plan)
        assert (
            len(tokenize_calls) == len(set(tokenize_calls)) == 2
        ), "no text is split twice in the same way"
