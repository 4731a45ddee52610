"""Removing lines that a site repeats on many of its pages.

A line is boilerplate where the share of a site's pages that hold it exceeds a
ratio.  A few pages of a small site say little about that share, so its lower
confidence bound is what counts.  Copies of a page count once, or a text with many copies would lose its
own lines everywhere.  The share is relative to the site, so a menu of a small site counts as
much as one of a large site, and a sentence that many sites quote once stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstack.llm.common import free_name, read_table
from filmstack.session import materialize

#: Menus and ads of large sites are mostly above this, sentences below it.
MAX_RATIO = 0.01
#: Standard deviations between a share and its lower bound (99.5% confidence).
DEVIATIONS = 2.58
#: Up to this many boilerplate lines (8 bytes each) go to every executor.
MOST_SENT = 500_000

_UNSEEN = r"(?is)<!--.*?-->|<(script|style|head)\b.*?</\1\s*>"
_BREAKS = r"(?i)\s*</?(p|div|br|li|ul|ol|h[1-6]|tr|table|nav|article|section|header|footer|body|html|title)\b[^>]*>\s*"


def page_text(html: Column) -> Column:
    """The visible text of a page with one line per block element."""
    text = F.regexp_replace(html, _UNSEEN, "")
    text = F.regexp_replace(text, _BREAKS, "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.trim(F.regexp_replace(text, r"\n{2,}", "\n"), F.lit("\n"))


def host(url: Column) -> Column:
    """The host of a URL in lower case, or null."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    """64 bits that stand for a line without its outer spaces."""
    return F.xxhash64(F.trim(line))


def least_share(held: Column, total: Column) -> Column:
    """Lower bound of a share of which ``held`` of ``total`` is a sample
    (Wilson's interval)."""
    share, spread = held / total, DEVIATIONS**2 / total
    return (share + spread / 2 - DEVIATIONS * F.sqrt(share * (1 - share) / total + spread / total / 4)) / (1 + spread)


def boilerplate_lines(pages: DataFrame, site: str, text: str, max_ratio: float = MAX_RATIO) -> DataFrame:
    """One row (site, key) for every line on two pages or more of a site whose
    share of the pages is above ``max_ratio`` even at its lower bound.  Pages with
    the same lines count as one.  Lines of spaces alone are never among them."""
    filled = F.filter(_lines(F.col(text)), lambda x: F.trim(x) != "")
    # A null key stands for the page itself, so one aggregation counts both.
    keys = F.concat(F.array(F.lit(None).cast("long")), F.array_distinct(F.transform(filled, _key)))
    different = pages.select(F.col(site).alias("site"), keys.alias("keys")).distinct()
    counted = (
        different.select("site", F.explode("keys").alias("key"))
        .groupBy("site", "key")
        .agg(F.count(F.lit(1)).alias("pages"))
        .where(F.col("key").isNull() | (F.col("pages") > 1))
    )
    counted = materialize(counted, "site-lines")
    totals = counted.where(F.col("key").isNull()).select(F.col("site").alias("of"), F.col("pages").alias("total"))
    found = counted.where(F.col("key").isNotNull()).join(totals, F.col("site").eqNullSafe(F.col("of")))
    return found.where(least_share(F.col("pages"), F.col("total")) > max_ratio).select("site", "key")


def drop_site_lines(
    pages: DataFrame,
    site: str,
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    counted: DataFrame | None = None,
) -> DataFrame:
    """``pages`` without the boilerplate lines in ``text``, and a column
    ``lines_dropped`` (or ``lines_dropped_`` if that name is taken).

    Every copy of such a line goes.  Other lines keep their order and spelling.
    A null text stays null and an empty one empty.  Rows without a site count
    as one site.  Pages with the same lines count as one.  Near copies count
    each, unless ``counted`` names the pages to count in place of all.

    A site has at most (lines per page / ratio) such lines.  The lists go to
    every executor while they are few; beyond that they are joined by site."""
    found = materialize(boilerplate_lines(pages if counted is None else counted, site, text, max_ratio), "boilerplate")
    lists = found.groupBy(F.col("site").alias("_site")).agg(F.collect_list("key").alias("_boilerplate"))
    if found.count() <= MOST_SENT:
        lists = F.broadcast(lists)
    joined = pages.join(lists, pages[site].eqNullSafe(lists["_site"]), "left")
    lines = _lines(pages[text])
    kept = F.filter(lines, lambda x: ~F.array_contains(lists["_boilerplate"], _key(x)))
    kept = F.when(lists["_boilerplate"].isNull(), lines).otherwise(kept)
    cut = F.when(pages[text].isNotNull(), F.array_join(kept, "\n"))
    return joined.select(
        *[cut.alias(c) if c == text else pages[c] for c in pages.columns],
        (F.size(lines) - F.size(kept)).alias(free_name(pages, "lines_dropped")),
    )


def page_lines(spark: SparkSession, root: str) -> DataFrame:
    """The text of all web pages without the lines that their host repeats."""
    pages = read_table(spark, root, "pages")
    texts = pages.select("page_id", "url", host(F.col("url")).alias("host"), page_text(F.col("html")).alias("text"))
    return drop_site_lines(materialize(texts, "page-texts"), "host")
