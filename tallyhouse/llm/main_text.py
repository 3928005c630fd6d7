"""Extract the main text of web pages by classifying flat text blocks (Kohlschütter et al., 2010).

A decision tree classifies each block using its word count and link density, those of its two
neighbours, and features derived from the surrounding markup.
"""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.arrays import to_string_list, apply_blockwise
from tallyhouse.llm.decision_tree import Tree, fit_tree, predict
from tallyhouse.llm.expressions import nested_literal, let
from tallyhouse.llm.html_blocks import BLOCK_SCHEMA, text_blocks

# Hand-written training data covering common page layouts, one row per block.
LABELLED_BLOCKS_PATH = Path(__file__).parent / "data" / "labelled_blocks.csv"


def extract_page_blocks(html: Column) -> Column:
    """Parse a page's HTML into an array of text blocks."""
    schema = f"array<{BLOCK_SCHEMA}>"
    arrow_type = to_arrow_type(DataType.fromDDL(schema))
    return apply_blockwise(
        lambda pages: pa.array(
            list(map(text_blocks, to_string_list(pages))), arrow_type
        ),
        schema,
        html,
    )


def _find_content_zone(blocks: Column) -> Column:
    """Return the zone that marks the page's main content, or null if there is none."""
    return F.coalesce(
        *(
            F.when(F.array_contains(blocks["zone"], zone), zone)
            for zone in ("article", "content")
        )
    )


def _build_block_features(
    blocks: Column, index: Column, content_zone: Column
) -> dict[str, Column]:
    block = blocks[index]
    features = {
        "in_core": block["zone"] == content_zone,
        "beside_core": block["zone"].isin("furniture", "form")
        | (block["zone"] != content_zone),
        "is_heading": block["kind"] == "heading",
        "is_prose": block["kind"] == "prose",
    }
    for prefix, context_block in (
        ("", block),
        ("previous_", F.get(blocks, index - 1)),
        ("next_", F.get(blocks, index + 1)),
    ):
        features[f"{prefix}link_density"] = (
            context_block["link_words"] / context_block["words"]
        )
        features[f"{prefix}words"] = context_block["words"]
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }


def read_builtin_labels(spark: SparkSession) -> DataFrame:
    """Read the labelled blocks bundled with the library."""
    with LABELLED_BLOCKS_PATH.open(encoding="utf-8") as csv_file:
        rows = nested_literal(
            list(csv.DictReader(csv_file)), "array<map<string, string>>"
        )
    column_types = {
        "page_id": "string",
        "zone": "string",
        "kind": "string",
        "words": "int",
        "link_words": "int",
    }
    exploded_df = spark.range(0, 1, 1, 1).select(
        F.posexplode(rows).alias("position", "row")
    )
    fields = (
        F.col("row")[name].cast(dtype).alias(name)
        for name, dtype in {**column_types, "is_main": "boolean"}.items()
    )
    return exploded_df.select("position", *fields)


def label_blocks(pages: DataFrame) -> DataFrame:
    """Label each page's blocks against its ground-truth `main_text`, which has one block per line."""
    blocks_df = pages.select(
        "page_id", "main_text", extract_page_blocks(F.col("html")).alias("blocks")
    )
    exploded_df = blocks_df.select(
        "page_id", "main_text", F.posexplode("blocks").alias("position", "block")
    )
    is_main = F.array_contains(F.split("main_text", "\n"), F.col("block.text"))
    return exploded_df.select(
        "page_id", "position", "block.*", is_main.alias("is_main")
    )


def train_block_tree(
    labelled_df: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 6,
    min_leaf_size: int = 4,
) -> Tree:
    """Fit a decision tree to labelled blocks, raising ValueError if there are more than `max_blocks`.

    The training data has three variants of each page (unchanged, without zones, and main text only)
    so that the tree also works without markup. The tree splits on the zone features first, so rules
    learned from the markup-free variants do not affect pages that mark their content.
    Blocks with a null `is_main` only contribute features to their neighbours.
    """
    if labelled_df.count() > max_blocks:
        raise ValueError(f"The labelled table has more than {max_blocks} blocks")
    augmented_df = labelled_df.selectExpr(
        "*", "explode(array('marked', 'bare', 'main')) AS version"
    )
    block = F.expr(
        "struct(position, words, link_words, kind, if(version = 'marked', zone, 'plain') zone, is_main)"
    )
    pages = (
        augmented_df.where("is_main OR version != 'main'")
        .groupBy("page_id", "version")
        .agg(F.sort_array(F.collect_list(block)).alias("blocks"))
    )
    blocks = F.col("blocks")
    features = _build_block_features(blocks, F.col("at"), F.col("core"))
    training_table = (
        pages.withColumn("core", _find_content_zone(blocks))
        .select("blocks", "core", F.posexplode("blocks.is_main").alias("at", "is_main"))
        .where("is_main IS NOT NULL")
        .select("is_main", *(value.alias(name) for name, value in features.items()))
        .toArrow()
    )
    feature_arrays = {name: training_table[name].to_numpy() for name in features}
    return fit_tree(
        feature_arrays,
        training_table["is_main"].to_numpy(),
        max_depth,
        min_leaf_size,
        strata=("in_core", "beside_core"),
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Return `page_id`, `url`, the main `text` (one block per line) and `n_chars` for each page.

    Null, empty or all-boilerplate `html` gives an empty text, and long pages are never truncated.
    Rows are processed independently, so null and duplicate ids and URLs pass through. Other columns
    are ignored, and empty input gives empty output. No shuffle is required.
    """
    blocks = F.col("blocks")

    def select_main_texts(content_zone: Column) -> Column:
        return F.filter(
            blocks,
            lambda _, index: predict(
                tree, _build_block_features(blocks, index, content_zone)
            ),
        )["text"]

    blocks_df = pages.select(
        "page_id", "url", extract_page_blocks(F.col("html")).alias("blocks")
    )
    text = F.array_join(let(_find_content_zone(blocks), select_main_texts), "\n")
    return blocks_df.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
