"""Jobs of (spark, tables_dir) that apply the corpus operators to whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.llm import (
    decontaminate,
    line_dedup,
    mixing,
    quality,
    quality_model,
    secret_scan,
    simhash,
    token_counts,
    token_files,
    warc,
)
from boardlens.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 2,048 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), max_tokens=2048)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and list the records found."""
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"))
    last = warc.read_archives(archives).where("is_last")
    response = F.col("record_type") == "response"
    return last.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.when(response, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score of every document; a third of the ids is held out from training."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality_model.fit_quality_model(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their spans, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))
    known = secret_scan.known_forms(F.col("secrets"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(secret_scan.joined_spans(known), 256).alias("base_sha256"),
        secret_scan.joined_spans(F.col("secrets")).alias("spans"),
    )


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and list each document's place and checksum."""
    return token_digests(read_table(spark, tables_dir, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Token files of ``docs``, read back: doc_id, start, n_tokens and the CRC-32 of each document's ids."""
    written = token_files.read_token_files(token_files.write_token_files(docs))
    return written.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of two or more lines, and the long lines, that an earlier place has."""
    cleaned = line_dedup.drop_repeated_runs(read_table(spark, tables_dir, "documents"), min_lines=2)
    return cleaned.select("row.doc_id", "row.text", "removed")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with up to a fifth of its words changed."""
    return decontaminate.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def text_form(text: Column) -> Column:
    """What a text looks like: the topic dimension of documents that carry no topic of their own."""
    return (
        F.when(text.contains(" | "), "table")
        .when(text.rlike(r"[#*$%&<>]{3}"), "markup")
        .when(text.contains("@") | text.contains("://"), "contact")
        .when(F.length(text) < 1000, "note")
        .otherwise("article")
    )


def mix_dimensions() -> dict[str, Column]:
    return {"source": F.col("source"), "language": F.col("lang"), "topic": text_form(F.col("text"))}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of copies that the target mix expects of it, and the number drawn."""
    docs = read_table(spark, tables_dir, "documents")
    cells = mixing.expected_copies(docs, mix_dimensions(), token_counts.token_count(F.col("text")))
    mixed = mixing.with_expected(docs, mix_dimensions(), cells)
    return mixed.select(
        "document.doc_id", "source", "language", "topic", "expected",
        mixing.copies(F.col("expected"), F.col("document.doc_id"), F.col("document.text")).alias("copies"),
    )
