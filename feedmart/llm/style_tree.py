"""Extract the main content of web pages using site style trees (Yi, Liu and Li, 2003).

The outlines of all pages on a host are merged into one tree whose nodes are their shared paths. A node with
nearly the same text and layout on every page is treated as site template, regardless of its name, and is pruned
from each page. So is a slot with rotating text but a fixed layout. Reader comments vary in both text and layout,
like articles, so elements that the markup identifies as boilerplate are removed first. Markup is also the only
signal available for a single-page host.

Nodes are keyed by path hash, so merging is an aggregation. No task ever holds a host's full tree or all its pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedmart.llm.frames import stored, text_or_empty
from feedmart.llm.html_outline import TextBlock, ContainerElement, read_outline
from feedmart.llm.pruning import NodeEntropy, select_article_blocks
from feedmart.operators.sizing import build_lookup_table

_OUTLINE_SCHEMA = """
    branches array<struct<parent: int, node: bigint, look: bigint, role: int>>,
    blocks array<struct<branch: int, chars: int, link_chars: int, is_title: boolean>>,
    texts array<string>,
    sightings array<struct<node: bigint, value: bigint, chars: int>>"""
_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
# About 30 MB.
_MAX_BROADCAST_NODES = 500_000


def extract_articles(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Replace `html` in (url, html, ...) rows with `text`: the article's blocks in page order, one per line.

    Character references are decoded, and whitespace within a block is collapsed to one space. Containers with
    less than `threshold` times the importance of the page's main text are pruned. Null, empty or textless HTML
    yields empty text, and pages are parsed in full regardless of length or depth. Pages without a host are
    evaluated individually. Duplicate rows each get their text, even if a host has only duplicate pages.
    """
    outlines = stored(parse_page_outlines(pages))
    layouts = stored(_collect_layout_nodes(outlines, build_style_tree(outlines)))
    if (layouts.agg(F.sum(F.size("tree"))).first()[0] or 0) <= _MAX_BROADCAST_NODES:
        layouts = F.broadcast(layouts)

    def select_blocks_batch(
        containers: pa.Array, blocks: pa.Array, trees: pa.Array
    ) -> pa.Array:
        selected = []
        for page_containers, page_blocks, nodes in zip(
            _rows(containers), _rows(blocks), _rows(trees)
        ):
            tree = {node: NodeEntropy(*entropy) for node, *entropy in nodes}
            outline = list(map(ContainerElement._make, page_containers)), list(
                map(TextBlock._make, page_blocks)
            )
            selected.append(select_article_blocks(*outline, tree, threshold))
        return pa.array(selected, pa.list_(pa.int32()))

    block_indices = F.arrow_udf(select_blocks_batch, "array<int>")(
        "branches", "blocks", "tree"
    )
    pruned = outlines.join(layouts, "layout", "left").withColumn("kept", block_indices)
    text = F.array_join(F.transform("kept", lambda idx: F.get("texts", idx)), "\n")
    return pruned.select(F.col("page").withField("text", text).alias("page")).select(
        "page.*"
    )


def parse_page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page into its `Outline` fields, a `page` struct of its other columns and a `layout` hash of its nodes."""
    schema = to_arrow_type(StructType.fromDDL(_OUTLINE_SCHEMA))

    def parse_batch(hosts: pa.Array, html_docs: pa.Array) -> pa.Array:
        return pa.array(
            map(read_outline, hosts.to_pylist(), html_docs.to_pylist()), schema
        )

    host = F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    outline = F.arrow_udf(parse_batch, _OUTLINE_SCHEMA)(
        host, text_or_empty("html")
    ).alias("outline")
    parsed = pages.select(
        F.struct("*").dropFields("html").alias("page"),
        (host != "").alias("has_host"),
        outline,
    )
    layout_key = F.when(F.col("has_host"), F.xxhash64("outline.branches.node"))
    return parsed.select("page", layout_key.alias("layout"), "outline.*")


def build_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute the `pages` count and the `styles` and `content` entropies of nodes shared by multiple pages.

    A text block's entropy is that of its distribution across pages, treating all numbers as equal. A node's
    content entropy is the length-weighted mean over its blocks.
    """
    occurrences = outlines.where(F.col("layout").isNotNull()).select(
        F.inline("sightings")
    )
    value_counts = occurrences.groupBy("node", "value").agg(
        F.count("*").alias("times"), F.sum("chars").alias("chars")
    )
    frequency, chars = F.col("times"), F.col("chars")
    n_pages = F.sum(F.when(chars == 0, frequency))
    nodes = build_lookup_table(
        value_counts,
        ["node"],
        n_pages.alias("pages"),
        (
            F.log(n_pages)
            - F.sum(F.when(chars == 0, frequency * F.log(frequency))) / n_pages
        ).alias("styles"),
        F.coalesce(
            F.try_divide(F.sum(chars * F.log(frequency)), F.sum(chars)), F.lit(0.0)
        ).alias("content"),
    )
    return nodes.where(F.col("pages") > 1)


def _collect_layout_nodes(outlines: DataFrame, tree: DataFrame) -> DataFrame:
    """Collect the style tree nodes used by each layout. Each list is bounded by the size of a single page."""
    layout_nodes = outlines.select(
        "layout", F.explode("branches.node").alias("node")
    ).distinct()
    node_list = F.collect_list(F.struct("node", *NodeEntropy._fields))
    return (
        layout_nodes.join(tree, "node").groupBy("layout").agg(node_list.alias("tree"))
    )


def _rows(lists: pa.Array) -> Iterator[list[tuple]]:
    """Convert each list of structs to a list of tuples, treating null as an empty list."""
    tuples = zip(
        *(
            field.to_numpy(zero_copy_only=False).tolist()
            for field in lists.flatten().flatten()
        )
    )
    return (
        list(islice(tuples, count))
        for count in lists.value_lengths().fill_null(0).to_pylist()
    )
