"""Extract the main text of web pages by removing each site's template (boilerplate).

Every element's subtree is hashed, the hashes are counted per host, and subtrees that recur across
many of a host's pages are removed. Pages are parsed once, and the aggregation shuffles only hashes.
The shuffle keys include the hash, which avoids skew even if one host has a third of all pages.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    get,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.frames import Columns, sanitize_text, with_arrow_columns
from tillhouse.llm.html_pages import PAGE_DDL, parse_page
from tillhouse.operators.frames import join_summary, checkpoint_with_size
from tillhouse.session import scratch_dir

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and fraction of a host's pages a subtree must appear on to be boilerplate.

    Articles quote each other, so ``article_pages`` and ``article_share`` apply instead inside
    content marked up as an article.
    """

    pages: int = 4
    share: float = 0.3
    article_pages: int = 10
    article_share: float = 0.8


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Replace the HTML column with ``text``: the article's blocks in document order, one per line.

    Character references are decoded, and whitespace within a block is collapsed. Null HTML or a
    page without content yields an empty string. Pages with identical blocks count once, so
    duplicates don't turn an article into boilerplate. Near-duplicates don't either, because a
    marked-up article that would lose most of its text is kept intact. Pages without a host skip
    template removal. All rows and other columns are preserved, except an existing ``text`` column.
    """
    passthrough = struct("*").withField(html_column, lit(""))
    html_df = pages.select(
        passthrough.alias("row"),
        extract_host(col(url_column)).alias("host"),
        sanitize_text(html_column).alias("html"),
    )
    parsed = with_arrow_columns(html_df, col("html"), _parse_pages, PAGE_DDL).drop(
        "html"
    )
    parsed = parsed.withColumn("page", xxhash64("host", "blocks", "subtrees"))
    staging_dir = scratch_dir(pages.sparkSession, "pages")
    parsed.write.parquet(staging_dir, compression="zstd")
    parsed = pages.sparkSession.read.schema(parsed.schema).parquet(staging_dir)

    with_ranges = parsed.join(
        checkpoint_with_size(_find_template_ranges(parsed, thresholds)).for_join,
        "page",
        "left",
    )
    texts = with_arrow_columns(
        with_ranges, struct("blocks", "deleted"), _extract_batch_texts, "text string"
    )
    row = col("row").dropFields(html_column).withField("text", col("text"))
    return texts.select(row.alias("row")).select("row.*")


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    return nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def _find_template_ranges(
    parsed: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return the block ranges to remove (``deleted``) for each ``page`` with template subtrees."""
    eligible = parsed.filter(col("host").isNotNull() & (size("subtrees") > 0))
    host_counts = eligible.groupBy("host").agg(
        count_distinct("page").alias("host_pages")
    )
    in_article = get("blocks.in_article", 0).alias("in_article")
    subtrees = eligible.select("host", "page", in_article, inline("subtrees"))

    subtree_counts = subtrees.groupBy("host", "hash").agg(
        count_distinct("page").alias("pages")
    )
    frequent = join_summary(
        subtree_counts.filter(col("pages") >= thresholds.pages), host_counts, ["host"]
    )
    shares = frequent.select(
        "host", "hash", "pages", expr("pages / host_pages AS share")
    )
    min_share = min(thresholds.share, thresholds.article_share)
    templates = checkpoint_with_size(shares.filter(col("share") >= min_share))

    share, pages = col("share"), col("pages")
    is_article_template = (share >= thresholds.article_share) & (
        pages >= thresholds.article_pages
    )
    is_template = when(col("in_article"), is_article_template).otherwise(
        share >= thresholds.share
    )
    matches = subtrees.join(templates.for_join, ["host", "hash"]).filter(is_template)
    return matches.groupBy("page").agg(
        collect_set(struct("first", "last")).alias("deleted")
    )


def _parse_pages(markups: pa.Array) -> Columns:
    pages = [parse_page(markup) for markup in markups.to_pylist()]
    return {name: [page[name] for page in pages] for name in ("blocks", "subtrees")}


def _extract_batch_texts(pages: pa.Array) -> Columns:
    return {"text": [_extract_page_text(**page) for page in pages.to_pylist()]}


def _extract_page_text(blocks: list[dict], deleted: list[dict] | None) -> str:
    if deleted:
        blocks = _remove_template_blocks(blocks, deleted)
    if blocks and not blocks[0]["in_article"]:
        blocks = _infer_article_blocks(blocks)
    return "\n".join(block["text"] for block in blocks)


def _remove_template_blocks(
    blocks: list[dict], template_ranges: list[dict]
) -> list[dict]:
    keep_mask = np.ones(len(blocks), bool)
    for block_range in template_ranges:
        keep_mask[block_range["first"] : block_range["last"] + 1] = False
    lengths = np.array([len(block["text"]) for block in blocks])
    is_near_duplicate = (
        blocks[0]["in_article"] and 2 * lengths[keep_mask].sum() < lengths.sum()
    )
    return (
        blocks if is_near_duplicate else [blocks[i] for i in np.flatnonzero(keep_mask)]
    )


def _infer_article_blocks(blocks: list[dict]) -> list[dict]:
    """Return the blocks from the first ``h1`` to the end of the container with the most text.

    Falls back to all blocks if there is no ``h1``.
    """
    start = next((i for i, block in enumerate(blocks) if block["tag"] == "h1"), None)
    if start is None:
        return blocks
    lengths, ends = Counter(), {}
    for i, block in enumerate(blocks[start:], start):
        lengths[block["container"]] += len(block["text"]) * (i > start)
        ends[block["container"]] = i + 1
    return blocks[start : ends[lengths.most_common(1)[0][0]]]
