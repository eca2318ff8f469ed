"""Jobs over fetched index pages: link tokens, manifests and crawl progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlens.operators import links
from boardlens.session import work_path
from boardlens.sources.tables import index_pages, listing_lines


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_pages(spark, tables_dir).select("page_id", "html")


def extract_link_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing-file link token of every page, with its 1-based position; repeats kept."""
    return links.link_codes(_pages(spark, tables_dir))


def build_manifest(spark: SparkSession, tables_dir: str, base: str = links.DEFAULT_BASE, directory: str = links.DEFAULT_DIR) -> DataFrame:
    """One download row (code, url, dest) per distinct link code over all pages."""
    return links.manifest(links.link_codes(_pages(spark, tables_dir)), base, directory)


def discover_listing_files(spark: SparkSession, tables_dir: str, base: str = links.DEFAULT_BASE, directory: str = links.DEFAULT_DIR) -> DataFrame:
    """Per page and distinct code, the download row; written as a Parquet table."""
    path = work_path(spark, "manifest")
    links.page_manifest(_pages(spark, tables_dir), base, directory).write.parquet(path)
    return spark.read.parquet(path)


def pending_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows whose listing file has not been downloaded yet."""
    manifest_rows = links.page_manifest(_pages(spark, tables_dir))
    return links.pending(manifest_rows, listing_lines(spark, tables_dir).select("doc_id"))


def crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index page: distinct codes linked, codes fetched by its crawl, documents and lines."""
    return links.crawl_coverage(_pages(spark, tables_dir), listing_lines(spark, tables_dir).select("doc_id", "line_no"))
