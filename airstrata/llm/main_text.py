"""Main text extraction (boilerplate removal) for web pages, using shallow text features (Kohlschütter et al., 2010).

Each page is flattened into text blocks without keeping a DOM tree. A decision tree classifies each block by its word
and link density features, those of its two neighbours, and a few features of the surrounding markup.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.llm.arrays import lengths_to_offsets
from airstrata.llm.decision_tree import Tree, fit_tree
from airstrata.llm.frames import sanitize_text, with_derived_columns
from airstrata.llm.html_blocks import FEATURES, extract_blocks

BLOCK_SEPARATOR = "\n\n"


def fit_extractor(
    labelled: DataFrame,
    *,
    max_blocks: int = 100_000,
    max_depth: int = 12,
    min_leaf: int = 8,
) -> Tree:
    """Train the block classifier on at most `max_blocks` blocks, sampled by hash.

    `labelled` has the schema of `html_examples.generate_training_pages`. A block of `html` is labelled as main text if
    it equals a paragraph of `text` after whitespace normalisation. A null `text` marks a page without main text. If
    the input has no blocks, the resulting tree keeps every block.
    """

    def label_blocks(pages: pa.StructArray) -> list:
        html_docs, texts = (column.to_pylist() for column in pages.flatten())
        blocks = extract_blocks(html_docs)
        examples = [[] for _ in html_docs]
        main_paragraphs = [
            {" ".join(paragraph.split()) for paragraph in text.split(BLOCK_SEPARATOR)}
            for text in texts
        ]
        for text, page_index, features in zip(
            blocks.texts.to_pylist(), blocks.pages.tolist(), blocks.features.tolist()
        ):
            examples[page_index].append(
                [*features, float(text in main_paragraphs[page_index])]
            )
        return [examples]

    pages = labelled.select(
        F.struct(sanitize_text("html"), sanitize_text("text")).alias("page")
    )
    examples = with_derived_columns(
        pages, F.col("page"), label_blocks, "examples array<array<float>>"
    )
    exploded = examples.select(F.xxhash64("page").alias("draw"), "examples").select(
        "draw", F.posexplode("examples")
    )
    sample = (
        exploded.orderBy(F.xxhash64("draw", "pos"))
        .limit(max_blocks)
        .toArrow()["col"]
        .combine_chunks()
    )
    training_data = sample.flatten().to_numpy().reshape(-1, len(FEATURES) + 1)
    return fit_tree(
        training_data[:, :-1],
        training_data[:, -1] > 0,
        max_depth=max_depth,
        min_leaf=min_leaf,
    )


def extract_main_text(
    pages: DataFrame, tree: Tree, *, html_column: str = "html"
) -> DataFrame:
    """Add `text` (the blocks classified as main text, separated by blank lines), `n_blocks` and `n_kept`.

    See `html_blocks.extract_blocks` for the definition of a block. Every page is parsed in full, in linear time, and
    malformed markup is handled as a browser would handle it. Null HTML and pages without main text produce an empty
    string. Rows are processed independently, so duplicate rows get the same results and no shuffle is needed.
    """
    schema = "text string, n_blocks long, n_kept long"
    return with_derived_columns(
        pages,
        sanitize_text(html_column),
        lambda html_docs: extract_main_text_batch(html_docs, tree),
        schema,
    )


def extract_main_text_batch(html_docs: pa.Array, tree: Tree) -> list:
    """Compute the output columns of `extract_main_text` for one Arrow batch of pages."""
    blocks = extract_blocks(html_docs.to_pylist())
    is_main_text = tree.predict(blocks.features)
    n_blocks, n_kept = (
        np.bincount(page_indices, minlength=len(html_docs))
        for page_indices in (blocks.pages, blocks.pages[is_main_text])
    )
    texts_per_page = pa.LargeListArray.from_arrays(
        lengths_to_offsets(n_kept), blocks.texts.filter(pa.array(is_main_text))
    )
    return [
        pc.binary_join(texts_per_page, pa.scalar(BLOCK_SEPARATOR, pa.large_string())),
        n_blocks,
        n_kept,
    ]
