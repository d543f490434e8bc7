"""Find near-duplicate documents with an LSH forest, and link them into groups.

A document is its set of distinct word pairs (:func:`shingles`); two documents are linked when their
sets' intersection is at least 80 % of their union. Exact copies of a set are one node from the start.

Each node has a MinHash signature. The forest keeps several orders of the nodes, each sorted by its own
run of hashes, so that nodes with a long common prefix are neighbours. Neighbours that agree in at
least the first hashes of a run are candidates: where many nodes are alike, sorting by the later hashes
puts the most similar ones side by side, so dense regions are searched deeper. Orders are range
partitioned, which splits a group of any size over tasks.

Candidates are confirmed on the full sets. A first search takes next neighbours in a few orders only,
which already joins most of a large group of alike nodes. Pairs inside a group can't change it, so the
full search leaves them out: its candidates are pairs between groups, however large the groups are.

Where more nodes than that agree in their first hashes, as texts that share a template do, a node's partner
can be out of reach. If such nodes are still in different groups, their pairs are found exactly: sets that are
similar enough share one of their rarest shingles (:func:`sharing_rare_shingles`).

Texts without words link with nothing. Null ids never name a group unless all its ids are null.
Repeated rows belong to the same group and each get a row. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagebook.llm.tokenizing import batches
from lineagebook.session import cut_lineage
from lineagebook.sources.tables import read_table

TREES = 24
PREFIX = 4      # hashes that candidates share at least
DEPTH = 8       # hashes that an order is sorted by
NEIGHBOURS = 6
FIRST_TREES = 4  # orders of the first search
SIMILARITY = 80  # per cent
COUNTERS = 1 << 20  # for ranking shingles by how common they are


@lru_cache
def _hash_parameters():
    r = np.random.default_rng(20)
    odd = lambda n: r.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return odd(256), odd(3), odd(TREES * PREFIX), odd(TREES * PREFIX)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD6E8FEB86659FD93
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def shingles(texts: pa.Array, words_each: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``words_each`` words of every text, ascending, and the n + 1
    bounds between texts.

    A-Z are lower-cased; spaces and the characters 9 to 13 separate words. A text with fewer words is
    one run of what it has; without words its set is empty."""
    table, multipliers, _, _ = _hash_parameters()
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), ""))
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    # Words are the stretches between blanks; texts end words too.
    edge = np.zeros(len(data) + 1, bool)
    edge[0] = edge[ends] = True
    solid = ~blank
    begins = np.flatnonzero(solid & (edge[:-1] | np.concatenate(([True], blank))[:-1]))
    stops = np.flatnonzero(solid & (edge[1:] | np.concatenate((blank, [True]))[1:])) + 1
    up, down = _powers(1 << int(len(data)).bit_length())
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(table[data] * up[:len(data)], dtype=np.uint64)))
    words = _mix((sums[stops] - sums[begins]) * down[begins])
    first = np.concatenate(([0], np.searchsorted(begins, ends)))
    runs = words.copy()
    counts = np.diff(first)
    last = np.repeat(first[1:], counts) - 1
    for i in range(1, words_each):
        at = np.arange(len(words)) + i
        inside = at <= last
        runs = _mix(runs * multipliers[0] + np.where(inside, words[np.minimum(at, len(words) - 1)] if len(words) else 0,
                                                     multipliers[1]))
    found, sizes = [np.zeros(0, np.uint64)], np.zeros(len(counts), np.int64)
    for t, (a, n) in enumerate(zip(first, counts)):
        if n:
            own = np.sort(runs[a:a + max(n - words_each + 1, 1)])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            found.append(own)
            sizes[t] = len(own)
    return np.concatenate(found), np.concatenate(([0], np.cumsum(sizes)))


def node_keys(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key per set: equal sets have equal keys."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mix(flat ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
    return _mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def signatures(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values (sets x hashes) of the non-empty sets that begin at ``starts``."""
    _, _, a, b = _hash_parameters()
    out = np.empty((len(starts), len(a)), ">u4")
    ends = np.append(starts[1:], len(flat))
    first = 0
    while first < len(starts):  # a stretch at a time, so that it stays in the processor's cache
        last = max(int(np.searchsorted(ends, starts[first] + 30_000, "right")), first + 1)
        part = flat[starts[first]:ends[last - 1]]
        hashed, at = np.empty_like(part), starts[first:last] - starts[first]
        for k in range(len(a)):
            np.multiply(part, a[k], out=hashed)
            np.add(hashed, b[k], out=hashed)
            out[first:last, k] = np.minimum.reduceat(hashed, at) >> np.uint64(32)
        first = last
    return out


def described(docs: DataFrame, words_each: int = 2) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, its node, and the node's signature."""
    def run(stream):
        for batch in batches(stream, max_bytes=1 << 19):
            flat, bounds = shingles(batch.column("text"), words_each)
            sizes, marks = np.diff(bounds), [None] * batch.num_rows
            has = np.flatnonzero(sizes)
            found = signatures(flat, bounds[has])
            # The first hashes follow the last, so that every order can go on to DEPTH.
            found = np.concatenate([found, found[:, :DEPTH - PREFIX]], 1)
            for i, mark in zip(has, found):
                marks[i] = mark.tobytes()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "doc": batch.column("doc"), "n_shingles": sizes, "node": node_keys(flat, bounds),
                "signature": pa.array(marks, pa.binary())})

    return docs.selectExpr("cast(doc_id as long) doc_id", "xxhash64(text) doc", "text").mapInArrow(
        run, "doc_id long, doc long, n_shingles long, node long, signature binary")


def neighbours(nodes: DataFrame, trees: int = TREES, reach: int = NEIGHBOURS, crowds: bool = True) -> DataFrame:
    """Distinct pairs (a < b) of ``nodes`` (node, group, signature) of different groups that are at most
    ``reach`` places apart in one of the forest's first ``trees`` orders and share its first hashes.

    With ``crowds`` there are also rows with a ``crowd``, the hash of what its nodes share: each names a node
    (a and b) that may share this with others out of its reach."""
    def run(stream):
        rows, seen = np.zeros((0, PREFIX // 2 + 3), np.int64), 0

        def found(pairs, crowd=None):
            pairs = np.sort(pairs, axis=1)
            return pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1], "crowd": pa.array(
                np.zeros(len(pairs), np.int64) if crowd is None else crowd, mask=np.full(len(pairs), crowd is None))})

        def crowded(some):
            some = np.unique(some[:, :-1], axis=0)
            key = np.zeros(len(some), np.uint64)
            for column in some[:, :-1].T:
                key = _mix(key + column.view(np.uint64) + np.uint64(1))
            return found(some[:, [-1, -1]], key.view(np.int64))

        for batch in stream:
            if not batch.num_rows:
                continue
            before = rows[-reach - 1:]
            runs = np.frombuffer(b"".join(batch.column("run").to_pylist()), np.int64).reshape(-1, DEPTH // 2)
            rows = np.concatenate([before, np.column_stack([runs[:, :PREFIX // 2], *(
                batch.column(name).to_numpy() for name in ("tree", "node", "group"))])])
            new, pairs, far = len(before), [], []
            for back in range(1, min(reach + 1, len(rows) - 1) + 1):
                later, earlier = rows[back:], rows[:-back]
                same = (later[:, :PREFIX // 2 + 1] == earlier[:, :PREFIX // 2 + 1]).all(1)
                same[:max(new - back, 0)] = False
                if back > reach:
                    far = [earlier[same], later[same]]
                else:
                    same &= later[:, -1] != earlier[:, -1]
                    pairs.append(np.column_stack([earlier[same, -2], later[same, -2]]))
            if pairs:
                yield found(np.concatenate(pairs))
            if crowds:
                # The first and last rows may have neighbours in another partition.
                yield crowded(np.concatenate([rows[new:new + max(reach + 1 - seen, 0)], *far]))
            seen += batch.num_rows
        if crowds and len(rows):
            yield crowded(rows[-reach - 1:])

    runs = nodes.select("node", "group", "signature", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")).select(
        "tree", F.expr(f"substring(signature, tree * {PREFIX * 4} + 1, {DEPTH * 4})").alias("run"), "node", "group")
    order = ["tree", "run", "node"]
    return runs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, "a long, b long, crowd long").where("a <> b or crowd is not null").distinct()


def apart_in_crowds(crowds: DataFrame, labels: DataFrame) -> DataFrame:
    """The nodes (node, group) of ``crowds`` (node, crowd) that hold more than one group."""
    members = crowds.join(labels, "node", "left").select("node", "crowd", F.coalesce("parent", "node").alias("group"))
    mixed = members.groupBy("crowd").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    return members.join(mixed, "crowd", "left_semi").select("node", "group").distinct()


def rare_shingles(sets: DataFrame, per_cent: int = SIMILARITY) -> DataFrame:
    """The rarest shingles of each of ``sets`` (node, group, hashes), so many that a similar enough set has one
    of them too: node, group, shingle, the set's size n, and the shingle's place ``at`` from the rarest.

    Shingles are ranked by how many sets have them, counted in :data:`COUNTERS` shared counters. Sharing one
    makes a shingle look more common, but the ranking is the same for all sets, which is what matters."""
    mask = COUNTERS - 1
    found = sets.select(F.explode("hashes").alias("h")).groupBy(F.col("h").bitwiseAND(F.lit(mask)).alias("h")).count().toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found.column("h").to_numpy()] = found.column("count").to_numpy()

    def run(stream):
        for whole in stream:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                hashes = batch.column("hashes").flatten().to_numpy()
                sizes = pc.list_value_length(batch.column("hashes")).to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                hashes = hashes[np.lexsort((hashes, counts[hashes & mask], owner))]
                at = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                rare = 100 * (sizes[owner] - at) >= per_cent * sizes[owner]
                owner = owner[rare]
                yield pa.RecordBatch.from_pydict({
                    "node": batch.column("node").to_numpy()[owner], "group": batch.column("group").to_numpy()[owner],
                    "shingle": hashes[rare], "n": sizes[owner], "at": at[rare]})

    return sets.select("node", "group", "hashes").mapInArrow(run, "node long, group long, shingle long, n long, at long")


def sharing_rare_shingles(sets: DataFrame, per_cent: int = SIMILARITY) -> DataFrame:
    """Pairs (a < b) of ``sets`` (node, group, hashes) of different groups, among them all that are similar enough.

    The rarest shingle that two sets share leaves room for enough common ones after it in both. Members of a
    shingle's largest group meet only those of other groups."""
    rare = cut_lineage(rare_shingles(sets, per_cent))
    held = rare.groupBy("shingle", "group").count().groupBy("shingle").agg(
        F.max(F.struct("count", "group")).alias("most"), F.count("*").alias("groups")).where("groups > 1")
    shared = cut_lineage(rare.join(held.select("shingle", F.col("most.group").alias("main")), "shingle").withColumn(
        "main", F.col("main") == F.col("group")))
    a, b = (shared.select("shingle", *[F.col(c).alias(f"{x}_{c}") for c in ("node", "group", "n", "at", "main")]) for x in "ab")
    a = a.where(f"{100 + per_cent} * (a_n - a_at) >= {2 * per_cent} * a_n")  # a is the smaller set
    enough = F.expr(f"a_group <> b_group and a_n <= b_n and "
                    f"{100 + per_cent} * least(a_n - a_at, b_n - b_at) >= {per_cent} * (a_n + b_n)")
    met = [x.join(y, "shingle").where(enough).select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"))
           for x, y in ((a.where("not a_main"), b), (a.where("a_main"), b.where("not b_main")))]
    return met[0].unionByName(met[1]).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, per_cent: int = SIMILARITY) -> DataFrame:
    """The ``pairs`` whose full sets are similar enough."""
    a, b = (sets.select(F.col("node").alias(x), F.col("hashes").alias(f"{x}_set")) for x in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    near = 100 * both >= per_cent * (F.size("a_set") + F.size("b_set") - both)
    return pairs.join(a, "a").join(b, "b").where(near).select("a", "b")


def follow(parents: DataFrame) -> DataFrame:
    """``parents`` (node, parent), where parents are smaller, with each node's last ancestor instead."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("up"))
        parents = cut_lineage(parents.join(up, "parent", "left").select(
            "node", F.coalesce("up", "parent").alias("parent"), F.col("up").isNotNull().alias("moved")))
        if parents.where("moved").isEmpty():
            return parents.select("node", "parent")
        parents = parents.select("node", "parent")


def relabelled(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """``pairs`` with both nodes' labels as ``ra`` and ``rb``, where they differ."""
    for x in "ab":
        pairs = pairs.join(labels.select(F.col("node").alias(x), F.col("parent").alias(f"r{x}")), x, "left").withColumn(
            f"r{x}", F.coalesce(f"r{x}", x))
    return pairs.where("ra <> rb")


def linked(edges: DataFrame) -> DataFrame:
    """The smallest node reachable over ``edges`` (a, b), for every node that isn't it itself.

    Each group hooks onto its smallest neighbour and nodes then follow their parents to the end, so
    the number of rounds grows with the logarithm of a group's size."""
    labels = None
    while True:
        hooks = cut_lineage(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
                            .groupBy("node").agg(F.min("parent").alias("parent")))
        if hooks.isEmpty():
            return labels if labels is not None else hooks
        step = follow(hooks)
        edges = cut_lineage(relabelled(edges, step).select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct())
        labels = step if labels is None else merged(labels, step)


def merged(labels: DataFrame, step: DataFrame) -> DataFrame:
    """``labels`` followed by the later ``step`` between their groups."""
    moved = labels.join(step.select(F.col("node").alias("parent"), F.col("parent").alias("next")), "parent", "left")
    return cut_lineage(moved.select("node", F.coalesce("next", "parent").alias("parent"))
                       .unionByName(step.join(labels.select("node"), "node", "left_anti")))


def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` with the groups joined that ``links`` (a, b) connect."""
    return merged(labels, linked(relabelled(links, labels).select(F.col("ra").alias("a"), F.col("rb").alias("b"))))


def members(pairs: DataFrame) -> DataFrame:
    """The nodes in ``pairs``."""
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def full_sets(docs: DataFrame, nodes: DataFrame, involved: DataFrame, words_each: int) -> DataFrame:
    """The sets (node, hashes) of the nodes that are ``involved`` (node), from the texts of ``docs``."""
    wanted = nodes.join(involved, "node", "left_semi").select(F.col("doc_id").alias("wanted"))

    def run(stream):
        for batch in batches(stream, max_bytes=1 << 19):
            flat, bounds = shingles(batch.column("text"), words_each)
            yield pa.RecordBatch.from_pydict({
                "node": node_keys(flat, bounds),
                "hashes": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat.view(np.int64)))})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return cut_lineage(texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
                       .mapInArrow(run, "node long, hashes array<bigint>").dropDuplicates(["node"]))


def near_duplicates(docs: DataFrame, words_each: int = 2) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, component_id (the smallest id in its group), kept
    (whether that is its own), and as keys the group and doc, the hash of its text."""
    rows = cut_lineage(described(docs, words_each))
    nodes = cut_lineage(rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")))
    group = F.coalesce("parent", "node")

    alone = nodes.withColumn("group", F.col("node"))
    close = cut_lineage(neighbours(alone, FIRST_TREES, 1, crowds=False))
    first = linked(cut_lineage(confirmed(close, full_sets(docs, nodes, members(close), words_each))))
    grouped = nodes.join(first, "node", "left").withColumn("group", group)
    near = cut_lineage(neighbours(grouped))
    pairs = near.where("crowd is null").select("a", "b")
    labels = joined(first, cut_lineage(confirmed(pairs, full_sets(docs, nodes, members(pairs), words_each))))

    apart = cut_lineage(apart_in_crowds(near.where("crowd is not null").select(F.col("a").alias("node"), "crowd"), labels))
    if not apart.isEmpty():
        sets = full_sets(docs, nodes, apart.select("node"), words_each)
        pairs = cut_lineage(sharing_rare_shingles(sets.join(apart, "node")))
        labels = joined(labels, cut_lineage(confirmed(pairs, sets)))

    named = nodes.join(labels, "node", "left").groupBy(group.alias("group")).agg(F.min("doc_id").alias("component_id"))
    by_node = nodes.join(labels, "node", "left").select("node", group.alias("group")).join(named, "group")
    found = rows.join(by_node, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"), "group", "doc")


def one_of_each(docs: DataFrame, words_each: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id, then
    text hash. Of repeated rows one stays; documents without words all stay. Columns are unchanged."""
    found = near_duplicates(docs, words_each)
    named = found.where("n_shingles > 0").groupBy("group").agg(F.min(F.struct("doc_id", "doc")).alias("best")).select("best.*")
    kept = named.unionByName(found.where("n_shingles = 0").select("doc_id", "doc"))
    kept = kept.select(F.col("doc_id").alias("_id"), F.col("doc").alias("_doc"))
    rows = docs.withColumns({"_own_id": F.col("doc_id").cast("long"), "_own": F.xxhash64("text")})
    return rows.join(kept, F.col("_own_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_doc")), "left_semi").dropDuplicates(
        ["_own_id", "_own"]).select(docs.columns)


def link_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
