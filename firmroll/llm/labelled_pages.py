"""Synthetic labelled pages for training the default block classifier.

Pages are assembled from hand-labelled templates of common page components. ``{+a-b}`` is a
placeholder for a to b words of main content and ``{-a-b}`` for a to b words of boilerplate. No
feature depends on the wording, so dummy words are used. Components are shuffled to keep the tree
from overfitting to which ones happen to be adjacent.

Many pages have all semantic tags, ids and classes stripped, and others wrap the article in
misleading ones, so the tree learns to rely on word counts and link densities. Labelled pages from
your own crawl can supplement or replace this dataset.
"""

import re
from itertools import count
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LINK = '<a href="/">{-1-3}</a>'
MENU = "<ul>" + f"<li>{LINK}</li>" * 4 + "</ul>"
BREADCRUMBS = " | ".join([LINK] * 4)
TEASERS = "<ul>" + '<li><a href="/">{-4-14}</a> {-1-1}</li>' * 2 + "</ul>"
REPLY = '<li><article><footer>{-1-5}</footer><div class="content">{-9-90}</div></article></li>'

# Article templates. TEXT is the placeholder for body components.
ARTICLES = (
    "<article><h1>{+1-14}</h1><p>{+30-200}</p>TEXT</article>",
    '<article><header><h1><a href="/">{+2-9}</a></h1></header><p>{+40-150}</p>TEXT</article>',
    "<article><header><h1>{+2-12}</h1><p>{+8-30}</p></header>"
    "<div><p>{+60-150}</p>TEXT</div></article>",
    "<article><h2>{+2-12}</h2><p>{+50-150}</p>TEXT<p>{+20-150}</p></article>",
    "<article><p>{+70-200}</p>TEXT<p>{+40-200}</p></article>",
    "<article><h1>{+2-9}</h1><p>{+30-99}</p>TEXT"
    "<section><h2>{+1-6}</h2><p>{+70-150}</p>TEXT</section></article>",
    "<main><h2>{+2-10}</h2><p>{+70-150}</p>TEXT</main>",
    "<div><h2>{+3-12}</h2><p>{+60-150}</p>TEXT<p>{+30-150}</p></div>",
    "<div><h2>{+3-12}</h2><p>{+40-90}</p><p>{+30-90}</p><p>{+30-90}</p></div>",
    "<main><h1>{+2-10}</h1>TEXT<p>{+30-150}</p></main>",
    '<div class="post"><h1>{+2-12}</h1><p>{+30-150}</p>TEXT</div>',
    '<div><h1>{+3-12}</h1></div><div class="entry-content"><p>{+60-150}</p>TEXT</div>',
    '<article><div class="entry-header"><h1>{+3-12}</h1></div>'
    '<div class="entry-content"><p>{+40-150}</p>TEXT</div><footer>{-2-12}</footer></article>',
    "<main><div><h1>{+3-14}</h1><p>{+8-40}</p></div><div><p>{+60-150}</p>TEXT</div></main>",
    "<article><div><p>{+40-120}</p></div><div><p>{+40-120}</p></div><div><p>{+30-90}</p></div>"
    "</article>",
    "<main>{+2-9}<br>{+50-150}<br>{+2-150}<br>{+50-150}</main>",
    "<div><h1>{+2-9}</h1><div>{+30-150}<br>{+2-150}<br>{+10-150}</div></div>",
    f"<table><tr><td>{MENU}</td><td><h1>{{+2-8}}</h1><p>{{+30-150}}</p>TEXT</td></tr></table>",
)
# Articles, or article sections, that may be too short to identify without semantic tags.
SHORT_ARTICLES = (
    "<article><h1>{+1-14}</h1></article>",
    "<article><h1>{+1-24}</h1><p>{+1-30}</p></article>",
    "<article><h1>{+1-24}</h1>TEXT</article>",
    "<article><p>{+1-9}</p>TEXT<div>{+1-9}</div></article>",
    "<article><div>{+1-9}</div><p>{+1-9}</p>TEXT</article>",
    "<article><p>{+1-99}</p><div>{+1-99}</div><p>{+1-99}</p></article>",
    "<article><div>{+1-9}</div><p>{+1-9}</p><div>{+1-9}</div></article>",
    "<article><p>{+45-400}</p></article>",
    "<main><h1>{+1-14}</h1>TEXT</main>",
    "<main><article><h1>{+1-9}</h1>TEXT</article><article><p>{+20-90}</p>TEXT</article></main>",
    "<article><p>{+60-200}</p>TEXT</article><article><p>{+20-50}</p><p>{+15-50}</p></article>",
    "<main><article><h2>{+1-9}</h2><p>{+20-200}</p>TEXT</article>"
    "<article><h2>{+1-9}</h2><p>{+20-200}</p></article></main>",
    "<article><h1>{+1-9}</h1>TEXT<section><h2>{+1-5}</h2>TEXT</section></article>",
    "<article><h1>{+1-9}</h1><div>TEXT</div><div>TEXT</div></article>",
    "<article><h1>{+1-9}</h1>TEXT"
    '<section id="social-life"><h2>{+1-4}</h2><p>{+20-150}</p></section></article>',
    "<article><h1>{+1-9}</h1>"
    '<section id="sharing"><h2>{+1-4}</h2><p>{+20-99}</p>TEXT</section></article>',
)
# Content-only pages with no boilerplate.
BARE_PAGES = (
    "{+1-300}",
    "<p>{+1-300}</p>",
    "TEXT",
    "<h1>{+1-12}</h1>TEXT",
    "<h2>{+1-9}</h2>TEXT",
)
# Article body components.
TEXTS = (
    "<p>{+20-500}</p>",
    "<p>{+20-120}</p>",
    "<p>{+8-50}</p><p>{+2-20}</p>",
    "<p>{+1-5}</p>",
    "<div>{+10-400}</div>",
    "<div>{+1-9}</div>",
    '<p>{+5-40} <a href="/">{+1-4}</a> {+5-40}</p>',
    '<p>{+2-5} <a href="/">{+1-3}</a> {+1-4}</p>',
    "<h2>{+1-8}</h2><p>{+15-90}</p>",
    "<h3>{+1-8}</h3><blockquote>{+5-40}</blockquote>",
    '<ul><li>{+2-9} <a href="/">{+1-2}</a> {+1-5}</li><li>{+1-9}</li></ul>',
    "<table><tr><th>{+1-2}</th><td>{+1-4}</td></tr></table><pre>{+3-20}</pre>",
)
# Link boilerplate that can appear inside or around an article.
LINKS = (
    MENU,
    "<h3>{-1-3}</h3>" + TEASERS,
    f"<p>{BREADCRUMBS}</p>",
    f"<div>{LINK}</div>",
)
# Boilerplate that appears in the same positions but could be mistaken for content without its
# markup. CHAT expands like TEXT, but is labelled as boilerplate.
BOXES = (
    '<div class="ad">{-1-30}</div>',
    '<p class="sponsored">{-2-60}</p>',
    '<p><span class="ad">{-1-20}</span></p>',
    '<div id="cookie-notice">{-10-300}</div>',
    '<div class="promo"><h3>{-1-6}</h3><p>{-10-150}</p></div>',
    f'<div class="related"><h2>{{-1-3}}</h2>{TEASERS}</div>',
    "<aside><p>{-10-400}</p></aside>",
    "<aside><h2>{-1-9}</h2>CHAT</aside>",
    "<aside><article><h2>{-2-12}</h2><p>{-10-90}</p></article></aside>",
    "<footer>{-2-200}</footer>",
    '<div class="share">{-1-9}</div>',
    "<form><p>{-1-30}</p></form>",
    "<form><h3>{-1-5}</h3>{-1-12}</form>",
    '<section class="comments"><p>{-1-500}</p><div>{-1-500}</div><p>{-1-500}</p></section>',
    '<div id="comments"><h2>{-1-4}</h2>CHAT</div>',
    '<div id="comments">CHAT</div>',
    '<div class="comment-content">CHAT</div>',
    '<article class="comment"><p>{-5-300}</p></article>',
    f'<div id="comments"><article><div>{LINK}</div><p>{{-15-150}}</p></article></div>',
    f'<div id="comments"><h2>{{-1-6}}</h2><ol>{REPLY * 3}</ol></div>',
)
# Boilerplate placed before or after the article.
SIDEBARS = (
    f"<nav>{MENU}</nav>",
    f"<nav><h3>{{-1-3}}</h3>{MENU}</nav>",
    f'<div class="sidebar"><h2>{{-1-3}}</h2><p>{{-5-35}}</p>{MENU}</div>',
    '<div class="widget"><h3>{-1-3}</h3><p>{-8-50}</p></div>',
    '<div class="notice">{-3-30}</div>',
    f'<div class="cookies"><p>{{-10-50}} {LINK}</p></div>',
    f"<aside><h2>{{-1-3}}</h2>{TEASERS}</aside>",
    "<form><p>{-2-15}</p><p>{-1-3}</p></form>",
    '<div class="related">'
    + '<div><h3><a href="/">{-3-10}</a></h3>{-1-15}</div>' * 3
    + "</div>",
    "<article><p>{-3-16}</p></article>",
    "<article><h3>{-2-8}</h3><p>{-3-12}</p></article>",
    '<article><h2><a href="/">{-3-10}</a></h2><p>{-3-25}</p></article>',
)
PAGE_HEADERS = (
    f"<header><h1>{{-1-3}}</h1>{MENU}</header>",
    f"<header><h1>{LINK}</h1><p>{{-2-10}}</p></header>",
    f'<div id="header"><div>{{-1-8}}</div>{MENU}</div>',
    "<header>{-1-8}</header>",
)
COMMENT = f'<div class="comment"><p>{LINK} {{-1-4}}</p><p>{{-3-120}}</p></div>'
PAGE_FOOTERS = (
    f'<div class="comments"><h3>{{-1-3}}</h3>{COMMENT * 3}</div>',
    f'<ol class="comments"><li><p>{{-1-4}}</p><p>{{-3-120}}</p><p>{LINK}</p></li></ol>',
    '<div class="comments">' + "<div><p>{-3-120}</p></div>" * 2 + "</div>",
    '<div class="comments"><h2>{-1-3}</h2><div><p>{-1-4}</p><p>{-3-50}</p></div></div>',
    '<div class="comments"><h3>{-1-3}</h3><p>{-3-40}</p><p>{-3-40}</p></div>',
    "<footer><p>{-3-60}</p></footer>",
    f"<footer>{MENU}<p>{{-3-40}}</p></footer>",
    "<footer>{-3-50}</footer>",
)
# Optional wrappers around the article or the whole page.
WRAPPERS = (
    "<form>PART</form>",
    '<div class="sidebar-layout">PART</div>',
    '<div class="content widget">PART</div>',
    '<div class="post comments-open">PART</div>',
    '<div id="content">PART</div>',
    "<main>PART</main>",
)
SEMANTIC_TAG_PATTERN = r"(?<=[</])(article|aside|footer|form|header|main|nav|section)\b"
# Sampling rates for content-only pages, pages without semantic markup, and wrapped pages.
BARE_SHARE = 0.06
UNMARKED_SHARE = 0.35
WRAPPED_SHARE = 0.5


def generate_labelled_pages(spark: SparkSession, n_pages: int = 4000) -> DataFrame:
    """Generate a deterministic DataFrame of synthetic pages with ``html`` and ``main_text``."""
    rng = Random(0)
    pages = [_render_layout(_generate_layout(rng), rng) for _ in range(n_pages)]
    return spark.createDataFrame(pa.Table.from_pylist(pages))


def _generate_layout(rng: Random) -> str:
    def sample_parts(
        parts: tuple[str, ...], min_count: int, max_count: int
    ) -> list[str]:
        return rng.choices(parts, k=rng.randint(min_count, max_count))

    def build_boilerplate(parts: list[str]) -> str:
        parts = [
            _strip_semantic_markup(part) if rng.random() < 0.3 else part
            for part in parts
        ]
        return shuffle_and_join(parts + sample_parts(inserts, 0, 1))

    def shuffle_and_join(parts: list[str]) -> str:
        return "".join(rng.sample(parts, len(parts)))

    def build_body(_: re.Match) -> str:
        return shuffle_and_join(
            sample_parts(TEXTS, 1, rng.choice([2, 9])) + sample_parts(inserts, 0, 1)
        )

    if rng.random() < BARE_SHARE:
        return rng.choice(BARE_PAGES).replace(
            "TEXT", "".join(sample_parts(TEXTS, 1, 5))
        )
    has_semantic_markup = rng.random() >= UNMARKED_SHARE
    inserts = LINKS + BOXES if has_semantic_markup else LINKS
    article = re.sub(
        "TEXT",
        build_body,
        rng.choice(ARTICLES + SHORT_ARTICLES if has_semantic_markup else ARTICLES),
    )
    before = "".join(sample_parts(PAGE_HEADERS, 0, 1)) + rng.choice(
        ["", build_boilerplate(sample_parts(SIDEBARS, 1, 3))]
    )
    after = build_boilerplate(
        sample_parts(SIDEBARS, 0, 2) + sample_parts(PAGE_FOOTERS, 0, 2)
    )
    if not has_semantic_markup:
        return _strip_semantic_markup(before + article + after)
    page = f"{before}PART{after}"
    if rng.random() < WRAPPED_SHARE:
        outer, inner = rng.sample([page, rng.choice(WRAPPERS)], 2)
        page = outer.replace("PART", inner)
    page = page.replace("PART", article)
    return re.sub(
        "CHAT", lambda _: "".join(sample_parts(TEXTS, 1, 9)).replace("{+", "{-"), page
    )


def _strip_semantic_markup(html: str) -> str:
    return re.sub(SEMANTIC_TAG_PATTERN, "div", re.sub(r' (class|id)="[^"]*"', "", html))


def _render_layout(layout: str, rng: Random) -> dict[str, str]:
    main_text_parts, token_ids = [], count()

    def fill_placeholder(match: re.Match) -> str:
        min_words = int(match[2])
        max_words = int(match[3])
        n_words = round(min_words * (max_words / min_words) ** rng.random())
        text = " ".join([f"{next(token_ids):02x}"] * n_words)
        if match[1] == "+":
            main_text_parts.append(text)
        return text

    return {
        "html": re.sub(r"\{([+-])(\d+)-(\d+)}", fill_placeholder, layout),
        "main_text": " ".join(main_text_parts),
    }
