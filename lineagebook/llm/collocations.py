"""Find the phrases of two and three words that hold together, per language.

The documents fall into a few *shards*. Every shard is mined completely, at a support lowered to its share of
the language's words: a phrase that reaches the support in the corpus reaches the lowered one in some shard.
The phrases frequent in any shard are the candidates, and the exact count of a candidate is the sum over all
shards. Rows are dealt by phrase, so mining, the union and the exact counts need one shuffle. Words below the
support cannot be part of a frequent phrase; the others get numbers, and phrases travel as numbers.

A phrase is scored at its weakest cut into two parts: 1,000,000 x a x a / (l x r), rounded down, with a, l and r
the counts of the phrase and its parts. A pair is dropped when some frequent longer phrase around it has at
least half its count.

A-Z are lower-cased. Phrases do not cross ``. , ; : ! ?``, line ends or documents; spaces and tabs separate
words. A null text is empty and a null language is ``und``. Rows with the same or no id all count. Without
phrases that are frequent enough there are no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagebook.llm.blocks import blocks, lower_case, numbered_words, one_list, packed, unpacked
from lineagebook.operators.ranking import sequence_within
from lineagebook.session import cut_lineage
from lineagebook.sources.tables import read_table

SUPPORT = 10
SHARDS = 4
BLOCK_BYTES = 12 << 20
COUNT_BITS = 40  # of a count within a block
BREAK = "\n"  # stands for whatever ends a piece; no word holds it


def numbered_texts(docs: DataFrame) -> DataFrame:
    """One row per block of ``docs`` (lang, text): its tokens as numbers, breaks as -1, and its distinct words of
    each language with their counts."""
    def run(stream):
        for block, batch in blocks(stream, BLOCK_BYTES):
            texts = pc.replace_substring_regex(lower_case(batch.column("text")), r"[.,;:!?\x0A-\x0D]", f" {BREAK} ")
            texts = pc.binary_join_element_wise(pc.replace_substring(texts, "\t", " "), *(
                pa.scalar(x, pa.large_string()) for x in (BREAK, " ")))
            codes, bounds, words = numbered_words(pc.split_pattern(texts, " "))
            langs = batch.column("lang").dictionary_encode()
            keys = codes * np.int64(len(langs.dictionary)) + np.repeat(langs.indices.to_numpy(), np.diff(bounds))
            keys[codes == pc.index(words, BREAK).as_py()] = -1
            distinct, tokens, counts = np.unique(keys, return_inverse=True, return_counts=True)
            skip = int(len(distinct) > 0 and distinct[0] < 0)
            of_word, of_lang = np.divmod(distinct[skip:], max(len(langs.dictionary), 1))
            yield pa.RecordBatch.from_pydict({
                "block": [block], "tokens": [packed((tokens - skip).astype(np.int32))],
                "words": one_list(words.take(pa.array(of_word)).cast(pa.string())),
                "langs": one_list(langs.dictionary.take(pa.array(of_lang))), "counts": one_list(pa.array(counts[skip:]))})

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        run, "block long, tokens binary, words array<string>, langs array<string>, counts array<long>")


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.unique(keys, return_inverse=True, return_counts=True)


def _phrases(left: pa.Table, right: pa.Table) -> pa.Table:
    """Distinct pairs and triples of a block's frequent words, with their counts. ``pair`` holds the numbers of
    the first two words and ``third`` that of the third, or 0. There are many rows, so what is the same for a
    shard's language, the shard and its lowered support, shares one number."""
    empty = np.zeros(0, np.int64)
    pairs, pair_counts, triples, thirds, triple_counts, least_of = empty, empty, empty, empty, empty, None
    if left.num_rows and right.num_rows:
        tokens = unpacked(left["tokens"][0].as_py(), np.int32)
        number = np.zeros(max(int(tokens.max(initial=0)), int(right["place"].to_numpy().max())) + 2, np.int64)
        least = number.copy()
        number[right["place"].to_numpy()] = right["number"].to_numpy()
        least[right["place"].to_numpy()] = right["least"].to_numpy()
        words = number[tokens]  # a break, -1, reads the last place, which is 0
        at = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
        pairs, inverse, pair_counts = _distinct(words[at] << 32 | words[at + 1])
        follows = np.flatnonzero(np.diff(at, append=-1) == 1)
        keys, _, triple_counts = _distinct(inverse[follows] << 32 | words[at[follows] + 2])
        triples, thirds = pairs[keys >> 32], keys & 0xFFFFFFFF
        by_number = np.argsort(number)
        firsts = np.concatenate([pairs, triples]) >> 32
        least_of = least[by_number[np.searchsorted(number, firsts, sorter=by_number)]]
    return pa.table({
        "pair": np.concatenate([pairs, triples]), "third": np.concatenate([np.zeros_like(pairs), thirds]),
        "counted": np.concatenate([pair_counts, triple_counts]) + (empty if least_of is None else (
            least_of * SHARDS + right["shard"][0].as_py() << COUNT_BITS))})


def frequent_phrases(texts: DataFrame, words: DataFrame, sizes: DataFrame, support: int) -> DataFrame:
    """Pairs and triples (pair, third) with their exact counts ``a`` of at least ``support``.

    ``words`` has the number of each frequent word, ``sizes`` the words per language and shard."""
    total = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    lowered = sizes.join(total, "lang").select("lang", "shard", F.ceil(support * F.col("n") / F.col("n_lang") - 1e-6).alias("least"))
    places = (texts.select(F.col("block").alias("of_block"), _shard().alias("shard"), F.posexplode(F.arrays_zip("langs", "words")).alias("place", "w"))
              .select("of_block", "shard", "place", F.col("w.langs").alias("lang"), F.col("w.words").alias("word"))
              .join(words.select("lang", "word", "number"), ["lang", "word"]).join(lowered, ["lang", "shard"])
              .select("of_block", "shard", "place", "number", "least"))
    found = texts.select("block", "tokens").groupBy("block").cogroup(places.groupBy("of_block")).applyInArrow(
        _phrases, "pair long, third long, counted long")
    mined = found.repartition("pair", "third").groupBy("pair", "third", F.shiftright("counted", COUNT_BITS).alias("least")).agg(
        F.sum(F.col("counted").bitwiseAND((1 << COUNT_BITS) - 1)).alias("n"))
    counted = mined.groupBy("pair", "third").agg(
        F.sum("n").alias("a"), F.max(F.col("n") >= F.floor(F.col("least") / SHARDS)).alias("candidate"))
    return counted.where(F.col("candidate") & (F.col("a") >= support)).drop("candidate")


def _shard():
    return F.pmod(F.xxhash64("block"), F.lit(SHARDS)).cast("int")


def _score(left: str, right: str, k: int):
    score = F.expr(f"(cast(1000000 as decimal(7,0)) * a * a) div (cast({left} as decimal(19,0)) * {right})")
    return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(docs: DataFrame, top: int, support: int = SUPPORT) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text): lang, rank, phrase, its count a, the counts l and r
    of the parts at its weakest cut, the language's number of words n, and the score."""
    texts = cut_lineage(numbered_texts(docs))
    sizes = cut_lineage(texts.select(_shard().alias("shard"), F.explode(F.arrays_zip("langs", "counts")).alias("w"))
                        .groupBy(F.col("w.langs").alias("lang"), "shard").agg(F.sum("w.counts").alias("n")))
    common = (texts.select(F.explode(F.arrays_zip("langs", "words", "counts")).alias("w"))
              .groupBy(F.col("w.langs").alias("lang"), F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("f"))
              .where(F.col("f") >= support))
    words = cut_lineage(sequence_within(common, [], [F.desc("f"), F.col("lang"), F.col("word")], "number"))
    phrases = cut_lineage(frequent_phrases(texts, words, sizes, support))

    pairs, triples = phrases.where("third = 0").drop("third"), phrases.where("third > 0")
    word = lambda i: words.select(F.col("number").cast("long").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("f").alias(f"f{i}"))
    first_word = word(1).join(words.select(F.col("number").cast("long").alias("w1"), "lang"), "w1")
    low = F.expr("pair & 4294967295")
    triples = triples.select("pair", F.shiftleft(low, 32).bitwiseOR(F.col("third")).alias("rest"), F.shiftright("pair", 32).alias("w1"),
                             low.alias("w2"), F.col("third").alias("w3"), "a")
    around = (triples.select("pair", "a").unionByName(triples.select(F.col("rest").alias("pair"), "a"))
              .groupBy("pair").agg(F.max("a").alias("longer")))
    alone = pairs.join(around, "pair", "left").where(F.coalesce(100 * F.col("longer") < 50 * F.col("a"), F.lit(True)))
    two = (alone.select(F.shiftright("pair", 32).alias("w1"), low.alias("w2"), "a").join(first_word, "w1").join(word(2), "w2")
           .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", _score("f1", "f2", 1).alias("cut")))
    three = (triples.join(pairs.select("pair", F.col("a").alias("f12")), "pair")
             .join(pairs.select(F.col("pair").alias("rest"), F.col("a").alias("f23")), "rest")
             .join(first_word, "w1").join(word(2), "w2").join(word(3), "w3")
             .select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                     F.least(_score("f1", "f23", 1), _score("f12", "f3", 2)).alias("cut")))
    scored = two.unionByName(three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = sequence_within(scored, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], "rank").where(F.col("rank") <= top)
    total = sizes.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the corpus."""
    return collocations(read_table(spark, sf_dir, "documents"), 2000)
