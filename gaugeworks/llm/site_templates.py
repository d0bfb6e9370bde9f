"""Main-text extraction by removing each site's template.

Each block element is hashed together with its subtree, and the hashes are counted per host.
Subtrees that appear on many of a host's pages are removed as template, regardless of markup. Ads
and user comments vary between pages, so the remaining lines are also dropped if the markup
identifies them as such or places them outside the article.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.llm.blocks import Block, map_texts
from gaugeworks.llm.page_outline import BOX, IN_ARTICLE, outline
from gaugeworks.operators.frames import with_columns_evaluated_once
from gaugeworks.operators.joins import attach, broadcast_if_small

_OUTLINE_SCHEMA = """
    lines array<struct<text: string, is_content: boolean>>,
    parts array<struct<digest: long, role: int, start: int, stop: int>>
"""


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count (``min_pages``) and fraction of a host's pages for a subtree to be template.

    Layout boxes use the lower ``box_share``, since sites rotate their menus and teasers. Prose and
    anything in a page's main section use ``prose_share``, since articles may quote each other.
    Subtrees marked as article content must also appear on at least ``min_article_pages`` pages.
    """

    min_pages: int = 3
    box_share: float = 0.2
    prose_share: float = 0.8
    min_article_pages: int = 10


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    passthrough_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return ``passthrough_cols`` with each page's main ``text`` and ``n_template_lines``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; ``<br>`` ends a block. The text is empty if ``html`` is null, empty or entirely
    template. No template is removed from pages whose ``url`` is null or has no host.
    """

    def parse_outlines(block: Block) -> list:
        return [*zip(*map(outline, block.strings()))]

    pages_with_host = pages.select(
        F.struct(*passthrough_cols).alias("row"), _host(), "html"
    )
    outlines = map_texts(
        pages_with_host, parse_outlines, _OUTLINE_SCHEMA, ["row", "host"], "html"
    )
    outlines = materialize(outlines, compression="zstd")
    template_subtrees = materialize(_find_template_subtrees(outlines, thresholds))
    subtree_hash = F.xxhash64("digest", "role")
    templates = template_subtrees.groupBy("host").agg(
        F.collect_list(subtree_hash).alias("template")
    )
    joined = attach(
        outlines, broadcast_if_small(templates, template_subtrees.count()), ["host"]
    )

    def is_template(part: Column) -> Column:
        return F.array_contains("template", F.xxhash64(part["digest"], part["role"]))

    template_parts = F.filter("parts", is_template)
    template_indices = F.flatten(
        F.transform(
            template_parts, lambda part: F.sequence(part["start"], part["stop"] - 1)
        )
    )
    retained_indices = F.array_except(
        F.transform("lines", lambda line, index: index), template_indices
    )
    joined = with_columns_evaluated_once(
        joined, rest=F.transform(retained_indices, lambda index: F.col("lines")[index])
    )
    result = F.col("row").withField("text", _join_content_lines("rest"))
    result = result.withField("n_template_lines", F.size("lines") - F.size("rest"))
    return joined.select(result.alias("row")).select("row.*")


def _find_template_subtrees(
    outlines: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return one row per template subtree, keyed by ``host``, ``digest`` and ``role``.

    Pages are deduplicated by article text so that copies are not mistaken for template. A host has
    at most ``1 / box_share`` times as many rows as its average page has subtrees.
    """
    pages = with_columns_evaluated_once(
        outlines.filter(F.isnotnull("host")), article=_join_content_lines("lines")
    )
    subtrees = F.array_distinct(F.arrays_zip("parts.digest", "parts.role"))
    distinct_pages = pages.filter(F.col("article") != "").groupBy(
        "host", F.xxhash64("article")
    )
    distinct_pages = materialize(
        distinct_pages.agg(F.min(subtrees).alias("parts")).select("host", "parts")
    )
    page_counts = materialize(
        distinct_pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    )
    subtree_counts = (
        distinct_pages.select("host", F.inline("parts"))
        .groupBy("host", "digest", "role")
        .count()
    )
    article_threshold = F.when(
        F.col("role") == IN_ARTICLE, thresholds.min_article_pages
    )
    frequent_subtrees = subtree_counts.filter(
        F.col("count") >= article_threshold.otherwise(thresholds.min_pages)
    )
    candidates = attach(frequent_subtrees, page_counts, ["host"])
    min_share = F.when(F.col("role") == BOX, thresholds.box_share).otherwise(
        thresholds.prose_share
    )
    return candidates.filter(F.col("count") >= min_share * F.col("n_pages")).drop(
        "count", "n_pages"
    )


def _join_content_lines(lines_col: str) -> Column:
    return F.array_join(
        F.filter(lines_col, lambda line: line["is_content"])["text"], "\n"
    )


def _host() -> Column:
    hostname = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(hostname), F.lit("")).alias("host")
