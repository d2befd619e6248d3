"""Main text extraction from web pages using shallow text features (Kohlschütter et al. 2010).

Each page is flattened into text blocks. A decision tree classifies each block as content or
boilerplate from its word count and link density, those of its two neighbours, and the surrounding
markup. Extraction requires no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    get,
    inline,
    lit,
    split,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.batches import chunked_udf
from tillhouse.llm.decision_tree import Tree, predict_tree, fit_tree
from tillhouse.llm.documents import temp_column_name, sanitize_text
from tillhouse.llm.html_blocks import BLOCK_TYPE, text_blocks

_BLOCK_FEATURES = ("furniture", "standing", "heading", "link_density", "words")
_NEIGHBOUR_FEATURES = ("link_density", "words")
_NEIGHBOUR_OFFSETS = {"previous": -1, "next": 1}
FEATURES = (
    *_BLOCK_FEATURES,
    *(f"{side}_{name}" for side in _NEIGHBOUR_OFFSETS for name in _NEIGHBOUR_FEATURES),
)


def train_block_tree(
    labelled_pages: DataFrame, *, max_depth: int = 10, max_blocks: int = 200_000
) -> Tree:
    """Train the block classifier on pages with `html` and the expected main `text`.

    A block is labelled as content if it equals a line of `text`. The tree is fitted on at most
    `max_blocks` blocks, sampled by hash. Rows with a null in either column are ignored. If there
    are no training blocks, the tree keeps everything.
    """
    pages = labelled_pages.where(col("text").isNotNull()).select(
        _extract_blocks().alias("blocks"), split("text", "\n").alias("lines")
    )

    def with_label(block: Column) -> Column:
        return block.withField("belongs", array_contains("lines", block.text))

    blocks = pages.select(
        inline(transform(_with_neighbour_features("blocks"), with_label))
    )
    sample = (
        blocks.orderBy(xxhash64(*blocks.columns))
        .limit(max_blocks)
        .drop("text")
        .toArrow()
    )
    feature_matrix = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return fit_tree(FEATURES, feature_matrix, sample["belongs"].to_numpy(), max_depth)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add a `text` column with the content blocks of the full `html`, one per line in page order.

    Entities are decoded, whitespace within a block is collapsed, and `br` ends a block. Null or
    empty pages, and pages with no main content, produce an empty string. Unclosed elements end with
    their parent or the page, and unmatched end tags are ignored. Rows are processed independently.
    """
    blocks_col = temp_column_name()
    content_blocks = F.filter(
        _with_neighbour_features(blocks_col), lambda block: predict_tree(tree, block)
    )
    text = array_join(content_blocks.getField("text"), "\n")
    return (
        pages.withColumn(blocks_col, _extract_blocks())
        .withColumn("text", text)
        .drop(blocks_col)
    )


def _extract_blocks() -> Column:
    result_type = f"array<{BLOCK_TYPE}>"
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(map(text_blocks, pages.to_pylist()), arrow_type)

    return chunked_udf(lambda: parse_pages, result_type)(sanitize_text("html"))


def _with_neighbour_features(blocks_col: str) -> Column:
    """Add the neighbouring blocks' features to each block, defaulting to 0 at page boundaries."""

    def add_features(block: Column, position: Column) -> Column:
        for side, offset in _NEIGHBOUR_OFFSETS.items():
            for name in _NEIGHBOUR_FEATURES:
                value = get(blocks_col, position + offset)[name]
                block = block.withField(f"{side}_{name}", coalesce(value, lit(0)))
        return block

    return transform(blocks_col, add_features)
