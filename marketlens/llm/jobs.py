"""The operators applied to the tables of a corpus folder.

Each function takes (spark, source_dir), where the folder holds ``documents``,
``pages``, ``labels`` and ``benchmark`` as Parquet, and returns a DataFrame over the whole
table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (decontamination, lines, pieces, quality, search, secrets, sharding, simhash,
                            substrings, urls, warc)
from marketlens.session import shared_path

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]
PIECE_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def default_model_file() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all pages to WARC archives, reads them back and lists the records."""
    pages = table(spark, source_dir, "pages")
    path = shared_path(spark, "llm", f"archives-{uuid.uuid4().hex}")
    warc.write_archives(pages, path)
    page_id = lambda c: F.col(c).cast(pages.schema["page_id"].dataType)
    return warc.verified_records(warc.read_archives(spark, path)).select(
        page_id("page").alias("page_id"), F.col("total_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", page_id("refers_to").alias("refers_to"), "url")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, ratios and verdict of the quality rules for every document."""
    return quality.apply_rules(table(spark, source_dir, "documents")).select("doc_id", "quality.*")


def document_pieces(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back its text.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    model = pieces.PieceModel.load(model_file or default_model_file())
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    decoded = pieces.decode_texts(pieces.encode_texts(docs, model), model)
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("exact"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(table(spark, source_dir, "documents"), shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_secrets(spark: SparkSession, source_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets found in every document, as counts and spans.

    Pass the same ``ledger`` folder each time, and only texts new to it are scanned.
    """
    ledger = ledger or shared_path(spark, "llm", f"secret-ledger-{uuid.uuid4().hex}")
    found = secrets.scan_texts(table(spark, source_dir, "documents").select("doc_id", "text"), ledger)
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block for every page URL; labels of the same number mark good pages."""
    labels = table(spark, source_dir, "labels").select(
        F.col("doc_id").alias("id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return urls.judge_urls(table(spark, source_dir, "pages"), labels, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes."""
    docs = table(spark, source_dir, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shard_rows(docs, 8).select(
        "doc_id", F.col("_size").alias("size"), "text_crc32",
        F.lit("bytes").alias("law"), F.col("_shard").alias("shard"), F.col("_slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without later copies of runs of two lines or more, or of one long line."""
    return lines.drop_repeated_lines(table(spark, source_dir, "documents"), removed_col="n_removed"
                                     ).select("doc_id", "text", "n_removed")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the alignment score."""
    return decontamination.find_leaks(table(spark, source_dir, "documents"),
                                      table(spark, source_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Removes every sequence of 35 words that occurs more than once from all documents."""
    found = substrings.remove_repeats(table(spark, source_dir, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best, by BM25 over all documents."""
    index = search.build_index(table(spark, source_dir, "documents"))
    return search.search(index, table(spark, source_dir, "benchmark"), k=20)
