"""Listing-file link tokens in index pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One to three digits directly followed by '.txt': the names of the
# per-area-code listing files an index page links to. The match is not
# anchored, so '1234.txt' yields '234'.
LINK_TOKEN = r"([0-9]{1,3})\.txt"


def link_tokens(html: Column) -> Column:
    """All tokens of a page, left to right, repeats kept (NULL html gives NULL)."""
    return F.regexp_extract_all(html, F.lit(LINK_TOKEN), 1)


def listing_url(code: Column, base: str) -> Column:
    """base || code || '/' || code || '.txt'."""
    return F.concat(F.lit(base), code, F.lit("/"), code, F.lit(".txt"))


def listing_dest(code: Column, directory: str) -> Column:
    """directory || '/' || code || '.txt'."""
    return F.concat(F.lit(directory), F.lit("/"), code, F.lit(".txt"))


def crawl_doc_id(page_id: Column, code: Column) -> Column:
    """Path of the listing file a crawl downloads: crawl-<page_id>/<code>.txt."""
    return F.concat(F.lit("crawl-"), page_id.cast("string"), F.lit("/"), code, F.lit(".txt"))
