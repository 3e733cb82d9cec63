"""Extract main text from web pages using shallow text features (Kohlschütter et al., 2010).

Each page is flattened into text blocks. A decision tree, trained on a small set of labelled pages,
classifies each block as content or boilerplate from the word count and link density of the block,
its adjacent blocks and its siblings. Tags and class names are only additional features: no
container is preselected, and no rule outside the tree drops a block by name.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.llm.batches import slices, text_udf
from firmroll.llm.decision_tree import Split, fit_tree
from firmroll.llm.html_blocks import CONTEXT_FLAGS, Block, extract_text_blocks

# A (field, offset) pair. The offset is relative to the current block, so 0 is the block itself.
Feature = tuple[str, int]

COUNT_FEATURES = (
    *(
        (field, offset)
        for offset in (0, -1, 1)
        for field in ("n_words", "link_density")
    ),
    *((field, 0) for field in ("sibling_words", "sibling_link_density", "n_siblings")),
    ("words_before", 0),
)
TAG_FEATURES = (
    *(
        (field, 0)
        for field in ("heading", "sibling_heading", "heading_before", "before_headline")
    ),
    *(
        (field, 0)
        for field in ("paragraph", "item", *CONTEXT_FLAGS, "box_words", "box_heading")
    ),
)


def train_block_tree(
    labelled_pages: DataFrame,
    features: Sequence[Feature] = COUNT_FEATURES + TAG_FEATURES,
    max_blocks: int = 100_000,
    max_depth: int = 16,
    min_leaf: int = 10,
) -> Split | bool:
    """Train a decision tree on pages with ``html`` and ground-truth ``main_text`` columns.

    A block is labelled positive if its words appear contiguously in ``main_text``. At most
    ``max_blocks`` blocks are sampled by hash. Pages with a null in either column are ignored. Tied
    leaves predict main content, as does a tree trained on no examples.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["html"])
        ):
            feature_rows, labels = [], []
            for html, main_text in zip(*map(_decode_texts, chunk.columns)):
                blocks, ground_truth = (
                    extract_text_blocks(html),
                    f" {' '.join(main_text.split())} ",
                )
                feature_rows += (
                    [_get_feature_value(blocks, i, feature) for feature in features]
                    for i in range(len(blocks))
                )
                labels += (f" {block.text} " in ground_truth for block in blocks)
            columns = [
                pa.array(feature_rows, pa.list_(pa.float64())),
                pa.array(labels, pa.bool_()),
            ]
            yield pa.record_batch(columns, ["x", "y"])

    pages = labelled_pages.select("html", "main_text").dropna()
    examples = pages.mapInArrow(build_examples, "x array<double>, y boolean")
    sample = examples.orderBy(F.xxhash64("x"), "y").limit(max_blocks).toArrow()
    feature_matrix = (
        sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(features))
    )
    return fit_tree(
        feature_matrix, np.asarray(sample["y"], bool), features, max_depth, min_leaf
    )


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html``, one per line in document order.

    HTML entities are decoded and whitespace within a block is collapsed. Malformed or truncated
    markup is tolerated. Every block is classified, so two equally strong content regions are both
    kept. A feature value equal to a split threshold takes the lower branch.

    Pages that are null, empty or have no main content produce an empty string. Each page is parsed
    in full and independently, without a shuffle, so duplicate rows get identical results. Empty
    input yields an empty DataFrame. Other columns are preserved; an existing ``text`` is replaced.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                _join_main_blocks(extract_text_blocks(html), tree)
                for html in _decode_texts(htmls)
            ],
            "string",
        )

    return pages.withColumn("text", text_udf(extract_batch, "string")("html"))


def is_main_content(blocks: Sequence[Block], index: int, tree: Split | bool) -> bool:
    """Return whether the tree classifies the block at ``index`` as main content."""
    while not isinstance(tree, bool):
        tree = (
            tree.at_most
            if _get_feature_value(blocks, index, tree.feature) <= tree.threshold
            else tree.above
        )
    return tree


def _join_main_blocks(blocks: Sequence[Block], tree: Split | bool) -> str:
    content_blocks = (
        block
        for index, block in enumerate(blocks)
        if is_main_content(blocks, index, tree)
    )
    lines = groupby(content_blocks, lambda block: block.line)
    return "\n".join(" ".join(block.text for block in line) for _, line in lines)


def _get_feature_value(blocks: Sequence[Block], index: int, feature: Feature) -> float:
    field, offset = feature
    return (
        float(getattr(blocks[index + offset], field))
        if 0 <= index + offset < len(blocks)
        else 0
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    encoded_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in encoded_texts]
