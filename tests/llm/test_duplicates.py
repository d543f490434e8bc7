"""Near-duplicates, repeated lines and benchmark items against brute force. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from lineagebook.llm import decontamination, line_dedup, near_dedup

WORDS = [a + b for a in "b d f g k l m n p r s t".split() for b in "a e i o u an en or".split()]


@pytest.fixture(scope="module")
def copies():
    """Texts of several lines, with copies in which a few words are changed."""
    r, docs = random.Random(4), []
    line = lambda: [r.choice(WORDS) for _ in range(r.choice([3, 9, 14, 20]))]
    for _ in range(25):
        base = [line() for _ in range(4)]
        for edits in (0, 0, 1, 2, 6, 14):
            text = [list(x) for x in base]
            for _ in range(edits):
                x = r.choice(text)
                x[r.randrange(len(x))] = r.choice(WORDS)
            docs.append("\n".join(" ".join(x) for x in text))
    return list(enumerate(docs))


def pairs_of(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(zip(w, w[1:])) if len(w) > 1 else frozenset([tuple(w)] if w else [])


def test_groups_equal_exact_linking(spark, copies):
    sets, group = {i: pairs_of(t) for i, t in copies}, {i: i for i, _ in copies}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_dedup.near_duplicates(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_pairs_among_many_texts_of_one_template(spark):
    """Two texts of a pair share 83 % of their word pairs, any others 78 %."""
    template = [f"t{i}" for i in range(130)]
    own = lambda i, n: [f"own{i}x{k}" for k in range(n)]
    docs = [(i, " ".join(template + own(i // 2 * 2, 4) + own(f"{i}last", 14))) for i in range(600)]
    found = near_dedup.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 2 * 2 for i, _ in docs}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_dedup.near_duplicates(odd_docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [
        (0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (5, 5), (6, 6), (7, 5), (7, 5)]
    left = near_dedup.one_of_each(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 2, 3, 4, 4, 5, 6]
    assert near_dedup.one_of_each(no_docs).isEmpty()


def one_apart(a, b):
    return (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
            or abs(len(a) - len(b)) == 1 and any(max(a, b, key=len)[:i] + max(a, b, key=len)[i + 1:] == min(a, b, key=len)
                                                 for i in range(max(len(a), len(b)))))


def test_repeated_lines_equal_brute_force(spark, copies):
    want, before = set(), []
    for i, text in copies:
        for n, line in enumerate(text.split("\n")):
            w = line.split()
            if w:
                if any(w == v or min(len(w), len(v)) >= 10 and one_apart(w, v) for v in before):
                    want.add((i, n))
                before.append(w)
    found = line_dedup.repeated_lines(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line) for r in found} == want and len(found) == len(want)


def test_short_lines_repeat_too(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\nfirst"), (2, "second\nAll rights reserved."), (3, "All rights reserved."),
                                  (4, "again\nagain\n\nagain")], "doc_id long, text string")
    left = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs))
    assert sorted(map(tuple, left.collect())) == [(1, "All rights reserved.\nfirst"), (2, "second"), (4, "again\n")]


def test_lines_of_odd_rows(odd_docs, no_docs):
    left = line_dedup.without_lines(odd_docs, line_dedup.repeated_lines(odd_docs))
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 2, 3, 4, 4, 5, 6]
    assert line_dedup.repeated_lines(no_docs).isEmpty()


def test_items_inside_longer_documents(spark, odd_docs, no_docs):
    r = random.Random(5)
    some = lambda n: [r.choice(WORDS) + r.choice(WORDS) for _ in range(n)]
    item = some(30)
    changed = [*item[:28], "other", *item[29:]]
    broken = [w if i % 4 else "other" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(i, " ".join(some(900) + part + some(900)))
                                  for i, part in enumerate((item, changed, broken, []))], "doc_id long, text string")
    items = spark.createDataFrame([(1, ", ".join(item).upper()), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()) == [(0, 1), (1, 1)]
    assert sorted(r.doc_id for r in decontamination.without_items(docs, items).collect()) == [2, 3]
    assert decontamination.without_items(odd_docs, items).count() == odd_docs.count()
    assert decontamination.contained_items(no_docs, items).isEmpty()


def test_items_without_an_id_are_found(spark):
    text = " ".join(WORDS[:30])
    docs = spark.createDataFrame([(1, text), (2, "another text")], "doc_id long, text string")
    items = spark.createDataFrame([(None, text)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()] == [(1, None)]


def test_line_spacing_does_not_matter(spark):
    words = WORDS[:12]
    changed = [*words[:11], "other"]
    docs = spark.createDataFrame([
        (None, " ".join(words[:5])), (1, "short line\n" + " ".join(words)), (2, "\t" + "  ".join(words) + " \r\n\n \t"),
        (3, "\t".join(changed) + "\r"), (4, " ".join(words[:5]) + "\r\n" + " ".join(words[1:])), (5, " \r\n"), (6, None)],
        "doc_id long, text string")
    found = line_dedup.repeated_lines(docs).collect()
    assert sorted((r.doc_id, r.line, r.first_doc_id, r.first_line) for r in found if r.first_doc_id) == [
        (2, 0, 1, 1), (3, 0, 1, 1), (4, 1, 1, 1)]
    assert [(r.doc_id, r.line) for r in found if r.first_doc_id is None] == [(4, 0)]
