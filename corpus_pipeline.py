"""A text corpus made ready for training, in five stages.

Documents that fail the quality rules go; then later copies of repeated line runs; then
all but one document of each group of near duplicates; then documents that hold a
benchmark item.  What is left is encoded as SentencePiece ids.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which ``run`` writes
as Parquet to the shared folder and rereads for the next stage.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, jobs, lines, pieces, quality, simhash
from marketlens.sources.stored import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.apply_rules(docs, out="_quality").where("_quality.kept").drop("_quality")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document, without later copies of runs of two lines or more, or of one long line."""
    return lines.drop_repeated_lines(docs, min_lines=2).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose fingerprints lie within four bits."""
    return simhash.keep_one_of_each(docs, shingle=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, but for items so short that any text may hold them."""
    keyed = docs.withColumn("_text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    leaks = decontamination.find_leaks(keyed, jobs.table(spark, source_dir, "benchmark"),
                                       id_col="_text_hash", least_words=decontamination.SEED_WORDS)
    return keyed.join(leaks.select("_text_hash").distinct(), "_text_hash", "left_anti").drop("_text_hash")


def encode_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with their piece ids; ``exact`` if the ids decode to the text."""
    model = pieces.PieceModel.load(jobs.default_model_file())
    decoded = pieces.decode_texts(pieces.encode_texts(docs, model), model, out="_decoded")
    return decoded.withColumn("exact", F.coalesce("text", F.lit("")) == F.col("_decoded")).drop("_decoded")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = jobs.table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
