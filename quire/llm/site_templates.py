"""Extract the main text of web pages after removing per-host boilerplate.

The first pass hashes the subtree of every block. Spark counts the distinct pages per host that
contain each subtree, and the second pass removes recurring subtrees before extracting the text.
Only hashes are shuffled for the count. A host's template stays small regardless of its page count,
because each template subtree must occur on a minimum fraction of the pages.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.html_tree import (
    BLOCK_TAGS,
    PROSE_TAGS,
    Element,
    get_ancestors,
    parse_html,
    get_subtree,
    iter_text_blocks,
)
from quire.llm.main_content import CONTENT_TAGS, find_article
from quire.llm.tasks import Columns, map_text_batches
from quire.operators.joins import join_on_keys
from quire.sources.scratch import stage

_CLASS_ATTRIBUTE_PATTERN = re.compile(
    r"""\bclass\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number and fraction of a host's distinct pages that must contain a subtree."""

    pages: int
    share: float

    def is_met_by(self, count_column: str) -> Column:
        return F.col(count_column) >= F.greatest(
            F.lit(self.pages), self.share * F.col("host_pages")
        )


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def subtree_hashes(elements: list[Element]) -> dict[Element, int]:
    """Hash the tags and text under each block. The lowest bit flags prose blocks.

    Whitespace is normalized and attributes other than ``class`` are ignored. Blocks are skipped if
    they have no text, are tagged as main content, or contain such a tag.
    """
    hashes, content_ancestors = {}, set()
    for element in reversed(elements[1:]):
        if element.tag in CONTENT_TAGS or element in content_ancestors:
            content_ancestors.add(element.parent)
            continue
        parts = []
        for child in element.children:
            if isinstance(child, str):
                parts += child.split()
            elif child in hashes:
                parts.append(f"<{hashes[child]}>")
        if parts:
            signature = " ".join(
                [
                    element.tag,
                    *_CLASS_ATTRIBUTE_PATTERN.findall(element.attributes),
                    *parts,
                ]
            )
            hashes[element] = _hash_text(signature) & ~1 | (element.tag in PROSE_TAGS)
    return {
        element: digest
        for element, digest in hashes.items()
        if element.tag in BLOCK_TAGS
    }


def _extract_host() -> Column:
    return F.lower(
        F.regexp_extract("url", r"^\s*(?:\w+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1)
    )


def _extract_page_subtrees(rows: pa.RecordBatch) -> Columns:
    """Return each page's host, article hash and subtree hashes, flagging those outside the article."""
    article_hashes, subtrees = [], []
    for html in rows["html"].to_pylist():
        elements = parse_html(html)
        hashes, article = subtree_hashes(elements), find_article(elements)
        article_elements = {*get_ancestors(article), *get_subtree(article, elements)}
        article_hashes.append(_hash_text("\n".join(iter_text_blocks(article))))
        subtrees.append(
            list({(digest, e not in article_elements) for e, digest in hashes.items()})
        )
    return rows["host"], article_hashes, subtrees


def detect_site_templates(
    pages: DataFrame,
    prose: RecurrenceThreshold = RecurrenceThreshold(pages=5, share=0.7),
    layout: RecurrenceThreshold = RecurrenceThreshold(pages=3, share=0.3),
    rotating: RecurrenceThreshold = RecurrenceThreshold(pages=3, share=0.005),
) -> DataFrame:
    """Return the ``template`` (recurring subtree hashes) of each ``host`` that has one.

    Articles can quote each other, so paragraphs, headings, lists and tables must meet the ``prose``
    threshold, while other blocks use ``layout``. Menus and ads vary between pages, so a block that
    usually appears outside the article only needs to meet ``rotating``. Pages with the same article
    text are counted once.
    """
    pages_with_host = pages.select(_extract_host().alias("host"), "html").filter(
        "host != '' AND html IS NOT NULL"
    )
    schema = "host string, content long, subtrees array<struct<subtree: long, beside: boolean>>"
    page_hashes = stage(
        map_text_batches(pages_with_host, _extract_page_subtrees, schema, column="html")
    )
    host_counts = page_hashes.groupBy("host").agg(
        F.count_distinct("content").alias("host_pages")
    )
    subtree_counts = (
        page_hashes.select("host", "content", F.inline("subtrees"))
        .groupBy("host", "subtree", "content")
        .agg(F.bool_and("beside").alias("beside"))
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("pages"), F.count_if("beside").alias("beside"))
        .filter(F.col("pages") >= min(prose.pages, layout.pages, rotating.pages))
    )
    is_rotating = rotating.is_met_by("beside") & F.expr("2 * beside > pages")
    is_recurring = F.when(
        F.expr("subtree & 1 = 1"), prose.is_met_by("pages")
    ).otherwise(layout.is_met_by("pages") | is_rotating)
    recurring_subtrees = join_on_keys(subtree_counts, host_counts, ["host"]).filter(
        is_recurring
    )
    return recurring_subtrees.groupBy("host").agg(
        F.collect_list("subtree").alias("template")
    )


def _strip_template(rows: pa.RecordBatch) -> Columns:
    texts, removed_counts = [], []
    for html, template in zip(rows["html"].to_pylist(), rows["template"]):
        elements = parse_html(html or "")
        if template.is_valid:
            template_hashes = set(template.values.to_numpy().tolist())
            for element, digest in subtree_hashes(elements).items():
                element.deleted = digest in template_hashes
        removed_counts.append(sum(e.deleted and not e.block.deleted for e in elements))
        texts.append("\n".join(iter_text_blocks(find_article(elements))))
    return rows["page_id"], rows["url"], texts, removed_counts


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``template_subtrees`` for each row of ``pages``.

    ``text`` has one line per article block, and ``template_subtrees`` counts the subtrees removed
    as boilerplate. ``templates`` defaults to ``detect_site_templates(pages)``. Null or empty
    ``html`` produces empty text, malformed markup is parsed on a best-effort basis, and a page
    without a host has no template. Ties between article candidates go to the first on the page, and
    long pages are not truncated. Duplicate rows are preserved, extra columns are ignored, and empty
    input returns no rows.
    """
    templates = stage(detect_site_templates(pages) if templates is None else templates)
    pages_with_host = pages.select(
        "page_id", "url", "html", _extract_host().alias("host")
    )
    pages_with_host = pages_with_host.join(templates, "host", "left")
    schema = "page_id long, url string, text string, template_subtrees int"
    return map_text_batches(pages_with_host, _strip_template, schema, column="html")
