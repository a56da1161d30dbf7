"""Extract the main text of web pages by removing site-level boilerplate.

The block subtrees of every page are hashed, and Spark counts each hash across the pages of a host.
Recurring subtrees are removed regardless of their tags and class names. Boilerplate that frequency
cannot detect, such as reader comments or the menu of a single-page host, is then removed by markup.

Counts are keyed by (host, subtree) and aggregated map-side, and each page is joined only with its
own recurring subtrees, so no task has to hold an entire host in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    lower,
    min_by,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from hourline.llm.arrays import text_or_empty
from hourline.llm.batches import flat_map
from hourline.llm.html_article import Page
from hourline.llm.html_tree import Element, parse_html
from hourline.llm.rows import enable_skew_split
from hourline.workspace import materialize

_HOST_PATTERN = (
    r"\A\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Frequency thresholds for classifying a subtree as part of a site template.

    A subtree must appear on at least `min_pages` pages of a host. Inside the likely article body,
    it must also appear on `article_pages` pages and on `article_share` of the host's pages, which
    preserves quotations and republished stories. The share requirement is waived at `section_pages`
    pages, since large hosts have sections with their own layouts. Pages with identical text are
    counted once.
    """

    min_pages: int = 3
    article_pages: int = 4
    article_share: float = 0.8
    section_pages: int = 100


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_template_subtrees` (subtrees removed) for each row.

    Null HTML yields empty text. Pages without a host are excluded from template detection. If
    removing templates would leave a page empty, those inside its article body are kept. Duplicate
    rows are preserved, and empty input yields empty output. Pages are parsed in full, and other
    columns are ignored.
    """
    host = lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    html = text_or_empty("html")
    keyed_pages = pages.select(
        xxhash64(host, html).alias("page"),
        *("page_id", "url"),
        when(host != "", xxhash64(host)).alias("host"),
        html.alias("html"),
    )
    pages_with_host = keyed_pages.filter("host IS NOT NULL").select(
        "page", "host", "html"
    )
    schema = "page long, host long, content long, subtrees array<long>"
    page_hashes = materialize(flat_map(pages_with_host, _hash_subtrees, schema))
    occurrences = page_hashes.select("page", explode("subtrees").alias("subtree"))
    recurring = (
        occurrences.join(_find_template_subtrees(page_hashes, thresholds), "subtree")
        .groupBy("page")
        .agg(collect_set(struct("subtree", "pervasive")).alias("recurring"))
    )
    id_type = pages.schema["page_id"].dataType.simpleString()
    schema = f"page_id {id_type}, url string, text string, n_template_subtrees long"
    compressed = keyed_pages.withColumn(
        "html", arrow_udf(_compress_pages, "binary")(html.cast("binary"))
    )
    pages_with_templates = compressed.join(enable_skew_split(recurring), "page", "left")
    return flat_map(pages_with_templates.drop("page"), _extract_page_text, schema)


def _find_template_subtrees(
    page_hashes: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return each recurring `subtree`, flagged `pervasive` if it meets the in-article thresholds."""
    host_counts = page_hashes.groupBy("host").agg(
        count_distinct("content").alias("host_pages")
    )
    subtree_counts = (
        page_hashes.groupBy("host", "content")
        .agg(min_by("subtrees", "page").alias("subtrees"))
        .select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= thresholds.min_pages)
    )
    share_cutoff = thresholds.article_share * col("host_pages")
    capped_cutoff = least(share_cutoff, lit(thresholds.section_pages))
    cutoff = greatest(lit(thresholds.article_pages), capped_cutoff)
    return subtree_counts.join(host_counts, "host").select(
        "subtree", (col("pages") >= cutoff).alias("pervasive")
    )


def _parse_page(host: int | None, html: str) -> list[Element]:
    """Parse HTML with the host as hash seed, so identical subtrees do not match across hosts."""
    return parse_html(html, (host or 0) % 2**64)


def _hash_subtrees(page: int, host: int, html: str) -> Iterator[tuple]:
    parsed = Page(_parse_page(host, html))
    content_hash = xxh3_64_intdigest(parsed.text().encode()) - 2**63
    yield page, host, content_hash, sorted({block.digest for block in parsed.blocks()})


def _compress_pages(pages: pa.Array) -> pa.Array:
    """Compress pages with Zstandard to reduce shuffle size.

    HTML dominates the shuffle, and Spark's default codec produces output a third larger on text.
    """
    compressor = zstandard.ZstdCompressor()
    return pa.array([compressor.compress(page.as_py()) for page in pages], pa.binary())


def _extract_page_text(
    page_id: int | None,
    url: str | None,
    host: int | None,
    compressed_html: bytes,
    recurring: list | None,
) -> Iterator[tuple]:
    elements = _parse_page(host, zstandard.decompress(compressed_html).decode())
    is_pervasive = {entry["subtree"]: entry["pervasive"] for entry in recurring or ()}
    template_elements = [
        element for element in elements[1:] if element.digest in is_pervasive
    ]
    for pervasive_elements in (
        [e for e in template_elements if is_pervasive[e.digest]],
        [],
    ):
        article_elements = (
            Page(elements, pervasive_elements).core() if template_elements else set()
        )
        removed = {
            *pervasive_elements,
            *(
                element
                for element in template_elements
                if element not in article_elements
            ),
        }
        if text := Page(elements, removed).text():
            break
    yield page_id, url, text, sum(element.parent not in removed for element in removed)
