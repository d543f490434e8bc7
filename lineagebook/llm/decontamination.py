"""Find documents that contain benchmark items.

Items and documents are compared as sets of five-word runs. An item counts as contained when at least
80 % of its runs occur in the document, however long the document is.

Candidates come from a MinHash sketch of each item: its runs with the smallest hashes. Items are
partitioned by size, and each partition keeps as many minima as a contained item can miss, plus one;
so every document that contains an item has one of them, and no containment is lost. Candidates are
then verified on the runs themselves. Documents are never compared with each other, and the join is on
single runs, so neither long documents nor passages that many documents share gather in one place.

Words are runs of letters and digits, in lower case. Items of fewer than five words, null and empty
texts match nothing. An item may have a null id. Repeated rows give one result; rows that share an id but not a text are judged one
by one. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagebook.session import cut_lineage
from lineagebook.sources.tables import read_table

WORDS_EACH = 5
CONTAINED = 80  # per cent


def words(text: str) -> Column:
    """Lower-case runs of letters and digits; the first may be empty and is dropped."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def runs(words_column: str, value) -> Column:
    """``value`` of every run of :data:`WORDS_EACH` words, a list of columns, in an array."""
    w = F.col(words_column)
    starts = F.when(F.size(w) >= WORDS_EACH, F.sequence(F.lit(0), F.size(w) - WORDS_EACH))
    return F.transform(starts, lambda i: value(*(F.get(w, i + k) for k in range(WORDS_EACH))))


def joined_run(*parts: Column) -> Column:
    return F.concat_ws(" ", *parts)


def item_runs(items: DataFrame) -> DataFrame:
    """Distinct runs of ``items`` (item_id, text): run, its hash and rank by hash within the item, the
    item's number of runs, and whether the run is in its sketch."""
    rows = items.where("text is not null").select("item_id", F.xxhash64("text").alias("item"), words("text").alias("w"))
    each = rows.select("item_id", "item", F.explode(F.array_distinct(runs("w", joined_run))).alias("run")).distinct()
    by_hash = each.withColumn("hash", F.xxhash64(F.split("run", " ")))
    # Items are bounded in length, so their runs can be put in order as an array.
    ordered = by_hash.groupBy("item_id", "item").agg(F.sort_array(F.collect_list(F.struct("hash", "run"))).alias("all"))
    sized = ordered.withColumn("n_runs", F.size("all"))
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("n_runs"))).cast("int")  # the size partition's upper bound
    minima = largest - F.ceil(largest * CONTAINED / 100).cast("int") + 1
    return sized.select("item_id", "item", "n_runs", minima.alias("minima"), F.posexplode("all").alias("rank", "r")).select(
        "item_id", "item", "n_runs", "r.run", "r.hash", (F.col("rank") < F.col("minima")).alias("in_sketch"))


def contained_items(docs: DataFrame, items: DataFrame, per_cent: int = CONTAINED) -> DataFrame:
    """Pairs of a document of ``docs`` (doc_id, text) and an item of ``items`` (item_id, text) that it
    contains: doc_id, item_id, n_runs, n_found, containment, and doc, the hash of the document's text."""
    known = cut_lineage(item_runs(items))
    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("doc"))
    sketch = known.where("in_sketch").select("hash").distinct()
    hashes = texts.select("doc_id", "doc", words("text").alias("w")).select(
        "doc_id", "doc", F.explode(runs("w", F.xxhash64)).alias("hash"))
    hits = cut_lineage(hashes.join(sketch, "hash", "left_semi").select("doc_id", "doc", "hash").distinct())
    pairs = hits.join(known.where("in_sketch"), "hash").select("doc", "item").distinct()

    held = texts.join(hits.select("doc").distinct(), "doc", "left_semi")
    held_runs = held.select("doc_id", "doc", words("text").alias("w")).select(
        "doc_id", "doc", F.explode(runs("w", joined_run)).alias("run"))
    shared = held_runs.join(known.select("item_id", "item", "n_runs", "run"), "run").distinct()
    found = shared.groupBy("doc_id", "doc", "item_id", "item", "n_runs").agg(F.count("*").alias("n_found")).where(
        F.col("n_found") * 100 >= F.col("n_runs") * per_cent)
    return found.join(pairs, ["doc", "item"], "left_semi").groupBy("doc_id", "doc", "item_id").agg(
        F.max(F.struct(F.expr("n_found / n_runs").alias("containment"), "n_found", "n_runs")).alias("best")).select(
        "doc_id", "item_id", "best.n_runs", "best.n_found", "best.containment", "doc")


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain one of ``items``, all columns unchanged."""
    found = contained_items(docs, items).select(F.col("doc_id").alias("_id"), F.col("doc").alias("_doc"))
    return docs.join(found, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_doc")), "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the corpus that contains a benchmark item, with the item."""
    return contained_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
