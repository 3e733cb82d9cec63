"""Parse HTML into a flat list of text blocks, with features for each block and its neighbours.

Only content that a browser would not render as text is dropped here. All other signals become
features.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from math import inf
from typing import NamedTuple

from firmroll.llm.rows import UNSPACED_SCRIPT_RANGES

# HTML tags grouped by their effect on text flow. More prominent headings have a higher rank.
HEADINGS = {"h1": 3, "h2": 2, "h3": 1, "h4": 1, "h5": 1, "h6": 1}
PARAGRAPHS = set("p pre blockquote".split())
ITEMS = set("li dt dd td th tr caption figcaption".split())
BLOCKS = HEADINGS.keys() | PARAGRAPHS | ITEMS
BLOCKS |= set(
    "address article aside body br center details dialog div dl fieldset figure".split()
)
BLOCKS |= set(
    "footer form header hgroup hr main menu nav ol section summary table ul".split()
)
# Blocks inside these tags count as siblings of the surrounding blocks.
TEXT_FLOW_TAGS = PARAGRAPHS | set(
    "dd details dl figure header hgroup ol section table tr ul".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg".split()
)
NON_TEXT_TAGS |= set("template textarea title video".split())

# Context flags derived from an element's tag or ARIA role, inherited by all its descendants.
TAG_FLAGS = {
    "in_article": {"article"},
    "in_main": {"main"},
    "in_header": {"header", "banner"},
    "in_form": {"form", "search"},
    "in_margin": set(
        "aside dialog footer menu nav complementary contentinfo navigation".split()
    ),
}
# Context flags derived from tokens in the id and class attributes, inherited the same way.
NAME_FLAGS = {
    "in_main": set("article content entry main post story".split()),
    "in_header": {"header", "masthead"},
    "margin_name": set("""
        ad ads advert adverts advertisement advertising anzeige aside banner breadcrumb breadcrumbs
        consent cookie cookies copyright footer gdpr login menu modal nav navbar navigation
        newsletter notice pager pagination popup promo publicidad publicite recommended reklama
        related share sharing sidebar signup social sponsor sponsored subscribe tags teaser toolbar
        topbar werbung widget
        """.split()),
    "comment_name": set("""
        comentario comentarios comment commentaire commentaires commenti comments disqus komentare
        komentarze kommentar kommentare reacties replies reply
        """.split()),
}
CONTEXT_FLAGS = (*TAG_FLAGS, "margin_name", "comment_name")
# An element with any other flag is a "box": a region marked up as separate from the main content.
CONTENT_FLAGS = {"in_article", "in_main"}
# A block outside any box is treated as if it were in a very large one.
UNBOXED_WORDS = 10**9
# Modifier classes such as "has-sidebar" or "category-advertising" do not identify an element's role.
MODIFIER_CLASS_PATTERN = r"(?<!\S)(has|with|without|no|tag|category)[-_]\S*"


class Block(NamedTuple):
    """A text block and its features. Blocks separated only by an inline box share a ``line``.

    Siblings are all blocks in the same container, including this one. ``heading_before`` is the
    heading rank of the block just before the first sibling. ``words_before`` counts the non-link
    words in all preceding non-sibling blocks. Box features describe the nearest enclosing box.
    """

    text: str
    line: int
    n_words: int
    link_density: float
    words_before: int
    heading: int
    n_siblings: int
    sibling_words: int
    sibling_link_density: float
    sibling_heading: int
    heading_before: int
    box_words: int
    box_heading: int
    before_headline: bool
    paragraph: bool
    item: bool
    in_article: bool
    in_main: bool
    in_header: bool
    in_form: bool
    in_margin: bool
    margin_name: bool
    comment_name: bool


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    # Nearest block element, nearest one not in TEXT_FLOW_TAGS, and nearest box; each may be self.
    holder: "_Element | None" = None
    container: "_Element | None" = None
    box: "_Element | None" = None
    marks: frozenset = frozenset()
    unseen: bool = False
    linked: bool = False
    in_code: bool = False
    # Index range [first, end) of the blocks inside this element.
    first: int = 0
    end: float = inf

    def family(self) -> "_Element":
        """Return the nearest container, skipping single-block wrappers other than ``article``."""
        container = self.container
        while container.end - container.first <= 1 and container.tag != "article":
            container = container.parent.container
        return container


@dataclass
class _Totals:
    heading_before: int = 0
    heading: int = 0
    n_blocks: int = 0
    n_words: int = 0
    n_linked: float = 0.0

    def add(self, n_words: int, link_density: float, heading_rank: int) -> None:
        self.n_blocks += 1
        self.n_words += n_words
        self.n_linked += n_words * link_density
        self.heading = max(self.heading, heading_rank)


def extract_text_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    container_totals, block_records = {}, []
    box_totals = defaultdict(_Totals, {None: _Totals(n_words=UNBOXED_WORDS)})
    n_unlinked, heading_rank, last_h1_line = 0, 0, -1
    for text, line, link_density, element in parser.blocks:
        siblings = container_totals.setdefault(
            element.family(), _Totals(heading_before=heading_rank)
        )
        words_before = round(n_unlinked - siblings.n_words + siblings.n_linked)
        n_words = _count_words(text)
        heading_rank = HEADINGS.get(element.holder.tag, 0)
        block_fields = text, line, n_words, link_density, words_before, heading_rank
        block_records.append((block_fields, element, siblings))
        siblings.add(n_words, link_density, heading_rank)
        if element.box:
            box_totals[element.box].add(n_words, link_density, heading_rank)
        if element.holder.tag == "h1":
            last_h1_line = line
        n_unlinked += n_words * (1 - link_density)
    return [
        Block(
            *block_fields,
            *(
                siblings.n_blocks,
                siblings.n_words,
                siblings.n_linked / siblings.n_words,
            ),
            *(siblings.heading, siblings.heading_before),
            *(box_totals[element.box].n_words, box_totals[element.box].heading),
            index < last_h1_line,
            *(element.holder.tag in PARAGRAPHS, element.holder.tag in ITEMS),
            *(flag in element.marks for flag in CONTEXT_FLAGS),
        )
        for index, (block_fields, element, siblings) in enumerate(block_records)
    ]


def _count_words(text: str) -> int:
    """Count words, treating every two characters of an unspaced script as one word."""
    n_unspaced = (
        0 if text.isascii() else len(re.findall(f"[{UNSPACED_SCRIPT_RANGES}]", text))
    )
    return text.count(" ") + 1 + n_unspaced // 2


class _PageParser(HTMLParser):
    """HTML parser that collects blocks as (text, line, link density, starting element) tuples."""

    def __init__(self):
        super().__init__()
        self._current = _Element("")
        self._current.holder = self._current.container = self._current
        self.blocks = []
        self._open = Counter()
        self._pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and not self._current.unseen:
            self._end_line()
            open_tag = self._current.holder.tag
            if open_tag == "p" and tag != "br" or open_tag == tag and tag in ITEMS:
                self.handle_endtag(open_tag)
        if tag not in VOID_TAGS:
            self._current = _create_child_element(
                self._current, tag, {name: value or "" for name, value in attrs}
            )
            self._current.first = len(self.blocks)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS and not self._current.unseen:
            self._end_line()
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            self._open[self._current.tag] -= 1
            self._current.end = len(self.blocks) + bool(self._pieces)
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._pieces.append((data, self._current))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, do not emit the remainder as text.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._end_line()

    def _end_line(self) -> None:
        line = len(self.blocks)
        for _, box_group in groupby(self._pieces, lambda fragment: fragment[1].box):
            fragments = list(box_group)
            if words := "".join(data for data, _ in fragments).split():
                link_words = "".join(
                    data for data, element in fragments if element.linked
                ).split()
                link_density = (
                    sum(map(len, link_words)) / sum(map(len, words))
                    if link_words
                    else 0.0
                )
                self.blocks.append(
                    (" ".join(words), line, link_density, fragments[0][1])
                )
        self._pieces = []


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str]
) -> _Element:
    style = attributes.get("style", "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    element = _Element(
        tag, parent, parent.holder, parent.container, parent.box, parent.marks
    )
    element.unseen = parent.unseen or is_hidden or tag in NON_TEXT_TAGS
    element.linked = parent.linked or tag == "a" and "href" in attributes
    element.in_code = parent.in_code or tag in ("pre", "code")
    if tag in BLOCKS:
        element.holder, element.container = element, (
            parent.container if tag in TEXT_FLOW_TAGS else element
        )
    # Skip html/body, whose classes describe page state, and syntax highlighting inside code.
    if tag not in ("html", "body") and not parent.in_code:
        id_and_classes = f"{attributes.get('id', '')} {attributes.get('class', '')}"
        if flags := _get_context_flags(tag, attributes.get("role"), id_and_classes):
            element.marks |= flags
            element.box = element if flags - CONTENT_FLAGS else parent.box
    return element


def _get_context_flags(tag: str, role: str | None, id_and_classes: str) -> set[str]:
    raw_tokens = (
        re.findall(
            "[A-Z]?[a-z]+|[A-Z]+", re.sub(MODIFIER_CLASS_PATTERN, "", id_and_classes)
        )
        if id_and_classes != " "
        else ()
    )
    tokens = set(map(str.lower, raw_tokens))
    tag_flags = {
        flag for flag, tags in TAG_FLAGS.items() if tag in tags or role in tags
    }
    return tag_flags.union(
        flag for flag, keywords in NAME_FLAGS.items() if tokens & keywords
    )
