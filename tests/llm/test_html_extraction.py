"""HTML extraction tests on synthetic pages that share no layout with the labelled training set."""

import html
import re
from collections import Counter
from itertools import pairwise
from math import log
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmroll.llm import queries
from firmroll.llm.decision_tree import Split, fit_tree
from firmroll.llm.html_blocks import extract_text_blocks
from firmroll.llm.html_extraction import (
    COUNT_FEATURES,
    extract_main_text,
    is_main_content,
    train_block_tree,
)
from firmroll.llm.labelled_pages import generate_labelled_pages
from tests.llm.pages import (
    COMMON_LAYOUTS,
    LINKS,
    MISLEADING_LAYOUTS,
    HELD_OUT_LAYOUTS,
    render_pages,
)
from tests.llm.support import (
    collect_and_check_passthrough,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, read_rows

PAGES_SCHEMA = "page_id long, html string"
LABELLED_SCHEMA = "html string, main_text string"
ARTICLE_TEMPLATE = (
    "<h1>{}</h1><p>{}<p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}</ul>"
)

LAYOUTS = [
    """<header><a href="/">Site</a></header><nav><ul>{links}</ul></nav><main><article>{story}
    <footer>{short}</footer></article><aside><p>{long}</p></aside></main><footer>{long}</footer>""",
    """<body class="nav-open"><form><div class="wrap has-sidebar"><div id="topMenu">{links}</div>
    <div class="post">{story}</div><div class="sideBar widget"><p>{long}</p></div></div></form>""",
    """<div class="cookieBanner">{long}</div><div class="story">{story}<div class="ad-slot">{short}
    </div></div><div id="comments"><div class="content"><p>{long}<p>{long}<p>{long}<p>{long}""",
    """<div class="x1"><ul>{links}</ul></div><div class="x2">{short}</div><div class="x3">{story}
    </div><div class="x4"><div><p>{long}</p></div><div><p>{short}</p></div></div>
    <div>{short}</div>""",
    """<table><tr><td><ul>{links}</ul><td>{story}<td>{short}<tr><td>{short}</table>""",
    """<aside><article><h2>{short}</h2><p>{long}</p></article></aside><main>{story}
    <form><label>{short}</label><input></form><div hidden>{long}</div></main>""",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


def extract_block_texts(page: str) -> list[str]:
    return [block.text for block in extract_text_blocks(page)]


def fit_tree_brute_force(
    rows: list[tuple], depth: int, min_leaf: int
) -> tuple[Split | bool, int]:
    """Return a tree fit by exhaustive split search and its cost. Each row ends with its label."""

    def entropy(subset: list[tuple]) -> float:
        return sum(
            n * log(len(subset) / n)
            for n in Counter(row[-1] for row in subset).values()
        )

    candidates = []
    for feature in range(len(rows[0]) - 1):
        for low, high in pairwise(sorted({row[feature] for row in rows})):
            subsets = [
                [row for row in rows if (row[feature] > low) == above]
                for above in (0, 1)
            ]
            if min(map(len, subsets)) >= min_leaf:
                impurity = round(sum(map(entropy, subsets)), 9)
                candidates.append((impurity, feature, (low + high) / 2, subsets))
    majority = 2 * sum(row[-1] for row in rows) >= len(rows)
    n_errors = sum(row[-1] != majority for row in rows)
    if candidates and depth and n_errors:
        _, feature, threshold, subsets = min(candidates)
        subtrees, costs = zip(
            *(fit_tree_brute_force(subset, depth - 1, min_leaf) for subset in subsets)
        )
        if sum(costs) + min_leaf <= n_errors:
            return Split(feature, threshold, *subtrees), sum(costs) + min_leaf
    return majority, n_errors


def compute_precision_recall(tree: Split | bool) -> tuple[float, float]:
    confusion = Counter()
    for page, main_text in render_pages(HELD_OUT_LAYOUTS * 20):
        blocks = extract_text_blocks(page)
        lines = main_text.split("\n")
        for index, block in enumerate(blocks):
            confusion[block.text in lines, is_main_content(blocks, index, tree)] += 1
    tp = confusion[True, True]
    return tp / (tp + confusion[False, True]), tp / (tp + confusion[True, False])


def test_blocks_are_decoded_and_free_of_markup():
    page = """<title>T</title><style>p {}</style><script>if (a<b) x="</p>";</script><!-- <p>c -->
        <P title="a>b">Fish &amp;\n\t ch<b>i</b>ps&nbsp;&#233;&#x1F41D; &lt;p&gt; 1 < 2<br>Next
        <![if x]><svg><text>icon</text></svg><p> </p>
        <ul><li>One<li><a href=x>Two</a> 2</ul><a hre"""
    assert extract_block_texts(page) == [
        "Fish & chips é🐝 <p> 1 < 2",
        "Next",
        "One",
        "Two 2",
    ]
    last_block = extract_text_blocks(page)[-1]
    assert (last_block.n_words, last_block.link_density) == (2, 0.75)


@given(
    st.lists(
        st.sampled_from([*"<>&#xpa'=/; ", *"</ <! <![ -- h1 div li script".split()])
    )
)
def test_handles_malformed_html(parts):
    assert all(
        text == " ".join(text.split()) != ""
        for text in extract_block_texts("".join(parts))
    )


def test_extracts_exact_article_from_unseen_layouts(spark, tree):
    rng, pages, expected = Random(1), [], []
    for layout in LAYOUTS * 5:
        lines = [
            make_prose(rng, rng.randint(n, 2 * n)) for n in (4, 40, 1, 15, 3, 30, 2)
        ]
        article = ARTICLE_TEMPLATE.format(*lines)
        boilerplate = {"short": make_prose(rng, 8), "long": make_prose(rng, 45)}
        pages.append(layout.format(story=article, links=LINKS, **boilerplate))
        expected.append("\n".join(lines))
    extracted = extract_main_text(make_df(spark, PAGES_SCHEMA, enumerate(pages)), tree)
    assert_same_rows(extracted.select("page_id", "text"), list(enumerate(expected)))


def test_keeps_article_and_drops_comments_regardless_of_length(spark, tree):
    rng, pages, expected = Random(1), [], []
    for _ in range(100):
        texts = [make_prose(rng, rng.choice([1, 5, 30, 100, 400])) for _ in range(6)]
        blocks = [
            rng.choice(["<p>{}</p>", "<div>{}</div>"]).format(text) for text in texts
        ]
        pages.append(
            '<article>{}{}{}</article><div class="comments">{}{}{}'.format(*blocks)
        )
        expected.append("\n".join(texts[:3]))
    extracted = extract_main_text(make_df(spark, PAGES_SCHEMA, enumerate(pages)), tree)
    assert_same_rows(extracted.select("page_id", "text"), list(enumerate(expected)))


def test_extracts_article_despite_misleading_tags_and_attributes(spark, tree):
    pages, expected = zip(*render_pages((MISLEADING_LAYOUTS + COMMON_LAYOUTS) * 5))
    extracted = extract_main_text(make_df(spark, PAGES_SCHEMA, enumerate(pages)), tree)
    assert_same_rows(extracted.select("page_id", "text"), list(enumerate(expected)))


def test_drops_inline_ads_and_keeps_code_comments(spark, tree):
    first = make_prose(Random(1), 50)
    second = make_prose(Random(2), 50)
    page = f"""<article><h1>Title</h1><p>{first} <span class="advert">Buy it now</span> {second}
        <pre>x = 1 <span class="comment"># one</span></pre></article>"""
    text = (
        extract_main_text(make_df(spark, PAGES_SCHEMA, [(1, page)]), tree).first().text
    )
    assert text == f"Title\n{first} {second}\nx = 1 # one"


def test_word_count_and_link_density_are_primary_features(spark, tree):
    assert tree.feature in COUNT_FEATURES
    counts_only_tree = train_block_tree(generate_labelled_pages(spark), COUNT_FEATURES)
    assert min(compute_precision_recall(counts_only_tree)) > 0.8
    assert min(compute_precision_recall(tree)) > 0.9


@pytest.mark.parametrize("seed", range(5))
def test_fit_tree_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    examples = rng.integers(8, size=(200, 3)).astype(float)
    labels = examples[:, 0] * examples[:, 1] + rng.normal(0, 6, 200) > 12
    rows = [(*row, label) for row, label in zip(examples.tolist(), labels.tolist())]
    assert (
        fit_tree(examples, labels, range(3), 5, 4)
        == fit_tree_brute_force(rows, 5, 4)[0]
    )


def test_tree_learns_from_labels_and_adjacent_block_features(spark):
    page = '<p><a href="/">go</a><p>before the<p>more of<p>end it'
    labelled = [(page, "before the")] * 10 + [(None, "no page"), ("no label", None)]
    tree = train_block_tree(make_df(spark, LABELLED_SCHEMA, labelled))
    assert tree == Split(("link_density", -1), 0.5, False, True)
    assert (
        extract_main_text(make_df(spark, PAGES_SCHEMA, [(1, page)]), tree).first().text
        == "before the"
    )
    assert train_block_tree(make_df(spark, LABELLED_SCHEMA, [])) is True
    assert (
        train_block_tree(make_df(spark, LABELLED_SCHEMA, [("tie", "tie"), ("tie", "")]))
        is True
    )


def test_handles_edge_case_rows(spark, tree):
    paragraphs = [make_prose(Random(n), 20) for n in range(10_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<html><script>unclosed", ""),
        ("Just some text.", "Just some text."),
        ("<div>" * 20_000 + paragraphs[0], paragraphs[0]),
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    pages = make_df(spark, PAGES_SCHEMA, [(None, page) for page, _ in cases] * 2)
    rows = collect_and_check_passthrough(
        extract_main_text(with_conflicting_columns(pages, "text", "blocks"), tree),
        2 * len(cases),
    )
    assert {(row["html"], row["text"]) for row in rows} == set(cases)
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, []), tree).isEmpty()


def test_job_extracts_article_from_every_sample_page(spark, sample):
    expected = []
    for page in read_rows(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", part) for part in re.split("</?(?:h1|p|br)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.main_texts(spark, sample), expected)
