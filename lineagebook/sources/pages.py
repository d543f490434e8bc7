"""Link discovery on landed HTML index pages, and the release file rule.

Pages are rows ``(page_id, url, html)``; each page is scanned by built-in regular expressions
on its executor, so any number of pages is handled in parallel.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineagebook import config

# Comments and script elements (to the end of the page if unclosed) hide their anchors.
_HIDDEN = r"(?is)<!--.*?(-->|$)|<script\b[^>]*>.*?(</script\s*>|$)"
# The href value of an <a> start tag: double-quoted, single-quoted or bare. Quoted values of the attributes
# before it are stepped over whole, whatever they hold.
_HREF = r"""(?is)<a\s[^>"']*?(?:(?:"[^"]*"|'[^']*')[^>"']*?)*?(?<=[\s"'])href\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""


def _unquote(v: Column) -> Column:
    # A quoted value holds no quote of its kind and a bare one holds none at all, so stripping
    # one quote at each end recovers the value exactly.
    return F.regexp_replace(v, r"""^["']|["']$""", "")


def extract_links(pages: DataFrame, html_col: str = "html", id_col: str = "page_id") -> DataFrame:
    """One row per ``<a href=...>`` outside comments and scripts: ``anchor_index`` numbers a
    page's anchors 1..n in document order; ``href`` is the value as written."""
    visible = F.regexp_replace(F.col(html_col), _HIDDEN, "")
    found = pages.select(
        F.col(id_col).alias(id_col),
        F.posexplode(F.regexp_extract_all(visible, F.lit(_HREF), 1)).alias("_i", "_v"))
    return found.select(
        id_col, (F.col("_i") + 1).cast("int").alias("anchor_index"),
        _unquote(F.col("_v")).alias("href"))


def attachment_id(url: Column, prefix: str = config.ATTACHMENT_PREFIX) -> Column:
    """The path segment after ``prefix`` read as a whole number (NULL when absent)."""
    seg = F.regexp_extract(url, re.escape(prefix) + r"([^/]*)", 1)
    return F.when(url.contains(prefix), seg.try_cast("bigint"))


def release_file_accepted(url: Column) -> Column:
    """The release file rule: an asset-host ``.xlsx`` with attachment id at least the first
    monthly id, or one of the allowed early files; never the denied consolidated workbook."""
    aid = attachment_id(url)
    monthly = (url.contains(config.ATTACHMENT_PREFIX) & url.contains(config.RELEASE_SUFFIX)
               & (aid >= config.MIN_ATTACHMENT_ID))
    allowed = url.contains(config.ATTACHMENT_PREFIX) & aid.isin(*config.ALLOWED_ATTACHMENT_IDS)
    denied = url.contains(config.ATTACHMENT_PREFIX) & aid.isin(*config.DENIED_ATTACHMENT_IDS)
    return F.coalesce((monthly | allowed) & ~denied, F.lit(False))


def select_release_files(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Distinct accepted URLs."""
    return urls.where(release_file_accepted(F.col(url_col))).select(F.col(url_col).alias("url")).distinct()
