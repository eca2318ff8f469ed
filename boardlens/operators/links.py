"""Index pages to link tokens and download manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.functions.links import crawl_doc_id, link_tokens, listing_dest, listing_url

DEFAULT_BASE = "http://listings.example/"
DEFAULT_DIR = "downloads"


def link_codes(pages: DataFrame) -> DataFrame:
    """(page_id, pos, code): every token of every page, 1-based position, repeats kept."""
    return pages.select("page_id", F.posexplode(link_tokens(F.col("html"))).alias("pos", "code")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("pos"), "code"
    )


def manifest(codes: DataFrame, base: str = DEFAULT_BASE, directory: str = DEFAULT_DIR) -> DataFrame:
    """One download row (code, url, dest) per distinct code text."""
    distinct = codes.select("code").distinct()
    return distinct.select("code", listing_url(F.col("code"), base).alias("url"), listing_dest(F.col("code"), directory).alias("dest"))


def page_manifest(pages: DataFrame, base: str = DEFAULT_BASE, directory: str = DEFAULT_DIR) -> DataFrame:
    """One download row per page and distinct code: (page_id, code, url, dest)."""
    codes = link_codes(pages).select("page_id", "code").distinct()
    return codes.select(
        "page_id", "code", listing_url(F.col("code"), base).alias("url"), listing_dest(F.col("code"), directory).alias("dest")
    )


def fetched_docs(lines: DataFrame) -> DataFrame:
    """Distinct doc_id values of downloaded listing lines."""
    return lines.select("doc_id").distinct()


def pending(manifest_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Manifest rows whose crawl file crawl-<page_id>/<code>.txt has no lines yet."""
    keyed = manifest_rows.withColumn("doc_id", crawl_doc_id(F.col("page_id"), F.col("code")))
    return keyed.join(fetched_docs(lines), "doc_id", "left_anti").drop("doc_id")


def crawl_coverage(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """Per index page: distinct codes, codes fetched, documents and lines of its crawl."""
    codes = link_codes(pages).select("page_id", "code").distinct()
    docs = fetched_docs(lines)
    fetched = (
        codes.withColumn("doc_id", crawl_doc_id(F.col("page_id"), F.col("code")))
        .join(docs, "doc_id", "left_semi")
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("fetched"))
    )
    n_codes = codes.groupBy("page_id").agg(F.count(F.lit(1)).alias("codes"))
    per_doc = lines.select("doc_id", "line_no").distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("lines"))
    crawl = F.regexp_extract(F.col("doc_id"), r"^crawl-([^/]*)/", 1)
    per_crawl = (
        per_doc.where(F.col("doc_id").rlike(r"^crawl-[^/]*/"))
        .groupBy(crawl.alias("crawl"))
        .agg(F.count(F.lit(1)).alias("docs"), F.sum("lines").alias("lines"))
    )
    base = pages.select("page_id", F.col("page_id").cast("string").alias("crawl"))
    zero = F.lit(0).cast("long")
    return (
        base.join(n_codes, "page_id", "left")
        .join(fetched, "page_id", "left")
        .join(per_crawl, "crawl", "left")
        .select(
            "page_id",
            F.coalesce("codes", zero).alias("codes"),
            F.coalesce("fetched", zero).alias("fetched"),
            F.coalesce("docs", zero).alias("docs"),
            F.coalesce("lines", zero).cast("long").alias("lines"),
        )
    )
