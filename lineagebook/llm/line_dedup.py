"""Remove lines that an earlier line repeats, exactly or but for one word.

Lines are compared as sequences of words. Two lines of at least ten words are near when replacing,
inserting or removing one word turns one into the other. That is found by a join on their deletion
neighbourhood: a line's key without each of its words in turn. Lines that differ in a replaced word
agree in the key without it; a line with a word more has a key that is the other's whole. Pairs are
verified on the words themselves, and of lines that are near, the earliest stays.

Only lines that share half their words with another one, in place, can be near; the others are set
aside first by comparing a few hashes, so the many lines that resemble nothing cost next to nothing.
Copies of a line are one line from the start. No two members of a group are paired with each other:
each meets only the earliest of those that share its key.

Exact repeats count however short a line is, so headings and closings stay where they come first. Earliest means the smallest doc_id
(null first), then the order in the text. A line goes if any earlier line is near it, even one that
goes too. Rows that repeat in id and text are one document and are treated alike. Null texts stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineagebook.session import cut_lineage
from lineagebook.sources.tables import read_table

NEAR_WORDS = 10


def text_lines(text: str) -> Column:
    """The lines of ``text`` with single spaces between words and none around them."""
    uneven = F.col(text).contains("  ") | F.col(text).contains("\t") | F.col(text).contains("\r")
    even = F.when(uneven, F.regexp_replace(text, r"[ \t\r]+", " ")).otherwise(F.col(text))
    return F.split(even, "\n")


def indexed_lines(docs: DataFrame) -> DataFrame:
    """Each line with words of ``docs`` (doc_id, text): its place, hash and half keys.

    Texts are hashed and cut before their lines become rows, so no row carries its whole text."""
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("doc"), text_lines("text").alias("lines"))
    lines = texts.select("doc_id", "doc", F.posexplode("lines").alias("at", "content")).withColumn("content", F.trim("content"))
    counted = lines.where("content <> ''").withColumn("n", F.length("content") - F.length(F.replace("content", F.lit(" "))) + 1)
    return counted.select(
        F.struct("doc_id", "doc", F.col("at").alias("line")).alias("place"), F.xxhash64("content").alias("line"),
        half_keys("content", "n").alias("halves"))


def half_keys(content: str, n: str) -> Column:
    """Hashes of the first and last halves of a line of ``n`` words. Lines whose lengths differ by one share
    one of the two lengths used here, and a changed word leaves one of the halves as it was."""
    def of(words: str) -> list[Column]:
        part = lambda sign: F.expr(f"substring_index({content}, ' ', {sign}cast({words} as int))")
        return [F.xxhash64(F.lit(0), part("")), F.xxhash64(F.lit(1), part("-"))]

    odd, even = of(f"({n} - 1) / 2"), of(f"{n} / 2")
    return F.when(F.col(n) < NEAR_WORDS, None).when(F.col(n) % 2 == 1, F.array(*odd)).otherwise(
        F.array(*even, *of(f"{n} / 2 - 1")))


def words_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``wanted`` lines (line, place) of ``docs`` with their words. Only texts that hold one are cut."""
    per_doc = wanted.groupBy(F.col("place.doc_id").alias("_id"), F.col("place.doc").alias("doc")).agg(
        F.collect_list(F.struct("place.line", F.col("line").alias("hash"), "place")).alias("wanted"))
    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("doc"))
    held = texts.join(per_doc, (texts["doc"] == per_doc["doc"]) & texts["doc_id"].eqNullSafe(F.col("_id")))
    lines = held.select(text_lines("text").alias("lines"), "wanted").select(
        F.explode(F.transform("wanted", lambda w: F.struct(w["hash"].alias("line"), w["place"].alias("place"),
                                                           F.trim(F.get("lines", w["line"])).alias("content")))).alias("w"))
    return lines.select("w.*").dropDuplicates(["line"]).select("line", "place", F.split("content", " ").alias("words"))


def one_edit_apart(a: str, b: str) -> Column:
    """Whether two word arrays differ by one word replaced, inserted or removed."""
    n, m = F.size(a), F.size(b)
    first = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    rest = lambda words, start: F.slice(words, start, F.greatest(n, m))
    return (F.when(n == m, rest(a, first + 1) == rest(b, first + 1))
            .when(n == m + 1, rest(a, first + 1) == rest(b, first))
            .when(m == n + 1, rest(a, first) == rest(b, first + 1)).otherwise(False))


def deletion_keys(lines: DataFrame) -> DataFrame:
    """For each of ``lines`` (line, place, words), its key without each word in turn, and its whole key.

    A key combines the hashes of (position, word) by exclusive or. Running totals give all keys of a
    line in one pass, so the longest line costs no more per word than a short one."""
    word = lines.select("line", "place", F.size("words").alias("n"), F.posexplode("words").alias("i", "word"))
    by_line = Window.partitionBy("line")
    before = by_line.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    until = by_line.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    here, shifted = F.xxhash64("word", "i"), F.xxhash64("word", F.col("i") - 1)
    xor = lambda *columns: columns[0] if len(columns) == 1 else columns[0].bitwiseXOR(xor(*columns[1:]))
    keyed = word.select("line", "place", "n", "i", F.bit_xor(here).over(by_line).alias("whole"), xor(
        F.coalesce(F.bit_xor(here).over(before), F.lit(0)), F.bit_xor(shifted).over(by_line),
        F.bit_xor(shifted).over(until)).alias("without"))
    return keyed


def near_lines(lines: DataFrame) -> DataFrame:
    """Pairs (line, place, earlier) of distinct ``lines`` (line, place, words): a line and the earliest
    one that is near it."""
    keys = cut_lineage(deletion_keys(lines))
    member = F.struct("place", "line")
    replaced = keys.select(F.xxhash64("without", "i", "n").alias("key"), "line", "place")
    leaders = replaced.groupBy("key").agg(F.min(member).alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = replaced.join(leaders, "key").where("first.line <> line").select(
        "line", "place", F.col("first.line").alias("earlier"), F.col("first.place").alias("earlier_place"))
    whole = keys.where("i = 0").select(F.col("whole").alias("key"), F.col("line").alias("short"), F.col("place").alias("short_place"))
    longer = keys.select(F.col("without").alias("key"), "line", "place").join(whole, "key")
    pairs = pairs.unionByName(longer.where("short_place < place").select(
        "line", "place", F.col("short").alias("earlier"), F.col("short_place").alias("earlier_place")))
    pairs = pairs.unionByName(longer.where("place < short_place").select(
        F.col("short").alias("line"), F.col("short_place").alias("place"), F.col("line").alias("earlier"),
        F.col("place").alias("earlier_place")))
    words = lambda x: lines.select(F.col("line").alias(x), F.col("words").alias(f"{x}_words"))
    near = pairs.distinct().join(words("line"), "line").join(words("earlier"), "earlier").where(
        one_edit_apart("line_words", "earlier_words"))
    return near.groupBy("line").agg(F.min("earlier_place").alias("near_place"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of ``docs`` (doc_id, text) to remove: doc_id, doc (the text's hash), line (its number from 0),
    and the earlier line's first_doc_id and first_line."""
    index = cut_lineage(indexed_lines(docs))
    first = cut_lineage(index.groupBy("line").agg(
        F.min("place").alias("place"), F.first("halves").alias("halves"), F.count("*").alias("copies")))
    halves = first.select("line", "place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b")
    similar = halves.join(shared, "half", "left_semi").select("line", "place").distinct()
    near = near_lines(cut_lineage(words_of(docs, similar)))
    repeated = first.select("line", F.col("place").alias("first_place"), "copies").join(near, "line", "left").where(
        "copies > 1 or near_place is not null")
    gone = index.select("place", "line").join(cut_lineage(repeated), "line").where(
        (F.col("place") != F.col("first_place")) | F.col("near_place").isNotNull())
    source = F.least("first_place", F.coalesce("near_place", "first_place"))
    return gone.withColumn("source", source).select("place.*", F.col("source.doc_id").alias("first_doc_id"),
                                                    F.col("source.line").alias("first_line"))


def without_lines(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``gone`` (doc_id, doc, line) lists, all other columns unchanged.
    A document that had lines and loses all of them goes as a whole."""
    per_doc = gone.groupBy(F.col("doc_id").alias("_id"), F.col("doc").alias("_doc")).agg(F.collect_set("line").alias("_gone"))
    joined = docs.join(per_doc, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_doc")), "left")
    lines = F.split("text", "\n")
    # Both arrays are bound once, so that the work is in proportion to the lines.
    both = F.struct(lines.alias("lines"), F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone").alias("kept"))
    kept = F.transform(F.array(both), lambda b: F.transform(b["kept"], lambda i: F.get(b["lines"], i)))[0]
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn("_text", text).where("_gone is null or trim(_text) <> ''").select(
        *[F.col("_text").alias("text") if c == "text" else docs[c] for c in docs.columns])


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line of the corpus that repeats an earlier one."""
    return repeated_lines(read_table(spark, sf_dir, "documents"))
