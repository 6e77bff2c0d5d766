"""Extract the main text of web pages, removing each site's template boilerplate.

Every element subtree is hashed by its tags and text. Spark counts the distinct pages of a host that
contain each subtree, and recurring subtrees become that host's templates. These are removed, along
with elements marked up as menus, adverts, forms or comments, which may differ from page to page.
Pages are scanned twice so that only hashes need to be aggregated and joined. Each page is joined to
just the templates it contains, regardless of how many its host has.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.markup import Page
from freshet.llm.staging import Staged, stage_result
from freshet.llm.urls import extract_host
from freshet.operators.skew import HotKeys

_OUTLINE_SCHEMA = """
    host string, row_key long, page long, subtrees array<struct<digest:long, in_article:boolean>>"""


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count and fraction of a host's pages a subtree must appear on to be a template."""

    pages: int
    share: float = 0.0


# No minimum share: a host may have many layouts, each used by a small fraction of its pages.
OUTSIDE_ARTICLE_THRESHOLD = TemplateThreshold(pages=3)
# Content marked up as an article needs a stricter threshold, since authors legitimately repeat text.
INSIDE_ARTICLE_THRESHOLD = TemplateThreshold(pages=6, share=0.8)


@stage_result("site-templates")
def site_templates(
    pages: DataFrame,
    around: TemplateThreshold = OUTSIDE_ARTICLE_THRESHOLD,
    within: TemplateThreshold = INSIDE_ARTICLE_THRESHOLD,
) -> DataFrame:
    """Return ``host`` and ``digest`` (the subtree hash) for each subtree that recurs on a host.

    Duplicate pages count once, and pages without a host are ignored. Without article markup,
    content that recurs as often as a template is indistinguishable from one.
    """
    return _find_template_subtrees(_stage_outlines(pages), around, within)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted ``text`` for each row of ``pages``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Templates are learned from ``pages`` unless provided. Null or empty HTML yields
    empty text, and malformed HTML is parsed on a best-effort basis. Null and duplicate ids pass
    through unchanged. Other columns are ignored.
    """
    # The arrays compress so well that Spark would broadcast them even when they don't fit in memory.
    page_templates = _templates_by_page(pages, templates).hint("shuffle_hash")
    text = F.arrow_udf(_extract_main_texts, "string")("html", "templates").alias("text")
    return (
        _with_join_keys(pages)
        .join(page_templates, ["host", "row_key"], "left")
        .select("page_id", "url", text)
    )


def _with_join_keys(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``row_key``. Ids may repeat; key collisions only lengthen the template list."""
    page_cols = "page_id", "url", "html"
    host = extract_host(F.col("url"))
    return pages.select(
        *page_cols, host.alias("host"), F.xxhash64(*page_cols).alias("row_key")
    )


def _stage_outlines(pages: DataFrame) -> DataFrame:
    pages_with_host = (
        _with_join_keys(pages)
        .select("host", "row_key", "html")
        .filter(F.col("host") != "")
    )
    return Staged(
        pages_with_host.mapInArrow(_extract_outline_batches, _OUTLINE_SCHEMA),
        "page-outlines",
    ).rows


def _find_template_subtrees(
    outlines: DataFrame, around: TemplateThreshold, within: TemplateThreshold
) -> DataFrame:
    distinct_outlines = outlines.drop("row_key").distinct()
    page_counts = outlines.groupBy("host").agg(
        F.count_distinct("page").alias("n_pages")
    )
    site_sizes = Staged(page_counts, "site-sizes")

    def meets_threshold(threshold: TemplateThreshold) -> Column:
        return F.col("count") >= F.greatest(
            F.lit(threshold.pages), threshold.share * F.col("n_pages")
        )

    recurring = (
        distinct_outlines.select("host", F.inline("subtrees"))
        .groupBy("host", "digest", "in_article")
        .count()
        .filter(F.col("count") >= min(around.pages, within.pages))
    )
    subtree_counts = Staged(recurring, "subtree-counts")
    return (
        HotKeys(subtree_counts.rows.groupBy("host").count())
        .join(subtree_counts.rows, site_sizes.rows, ["host"], "digest")
        .filter(
            F.when(F.col("in_article"), meets_threshold(within)).otherwise(
                meets_threshold(around)
            )
        )
        .select("host", "digest")
    )


@stage_result("page-templates")
def _templates_by_page(pages: DataFrame, templates: DataFrame | None) -> DataFrame:
    """Return ``host``, ``row_key`` and ``templates`` (hashes) for each page containing a template."""
    outlines = _stage_outlines(pages)
    join_keys = ["host", "digest"]
    if templates is None:
        templates = _find_template_subtrees(
            outlines, OUTSIDE_ARTICLE_THRESHOLD, INSIDE_ARTICLE_THRESHOLD
        )
    staged_templates = Staged(templates.select(*join_keys), "site-templates").rows
    subtrees = outlines.select(
        "host", "row_key", F.explode("subtrees.digest").alias("digest")
    )
    return (
        HotKeys(subtrees.groupBy(*join_keys).count())
        .join(subtrees, staged_templates, join_keys, "row_key")
        .groupBy("host", "row_key")
        .agg(F.collect_set("digest").alias("templates"))
    )


def _extract_outline_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    subtrees_type = pa.list_(
        pa.struct([("digest", pa.int64()), ("in_article", pa.bool_())])
    )
    for batch in batches:
        digests, subtrees = [], []
        for html in batch["html"]:
            page = Page(html.as_py())
            digests.append(page.digest)
            subtrees.append(sorted({(x.digest, x.in_article) for x in page.subtrees}))
        outline_arrays = pa.array(digests, pa.int64()), pa.array(
            subtrees, subtrees_type
        )
        columns = [batch["host"], batch["row_key"], *outline_arrays]
        yield pa.record_batch(columns, ["host", "row_key", "page", "subtrees"])


def _extract_main_texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
    pairs = zip(pages, templates, strict=True)
    texts = (
        Page(html.as_py()).main_text(set(digests.as_py() or ()))
        for html, digests in pairs
    )
    return pa.array(texts, pa.string())
