"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with all their columns; the
last returns the packed pieces. ``run`` writes every stage's result as Parquet and reads it again, so
a stage starts from what its predecessor kept, and lost executors cost at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagebook.llm import decontamination, language_id, line_dedup, near_dedup, packing
from lineagebook.llm.tokenizing import vocabulary_path
from lineagebook.session import cut_lineage
from lineagebook.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the corpus's languages; texts without letters go."""
    network = language_id.train(docs.where(~language_id.held_out()))
    found = language_id.identify(docs, network, "_language", "_probability")
    return found.where((F.col("_language") != language_id.UNKNOWN) & (F.col("_probability") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier lines repeat; ``n_chars`` follows the text."""
    kept = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.one_of_each(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' pieces in sequences of 2,048 tokens."""
    return packing.packed_pieces(docs, vocabulary_path())


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
