"""Phrases against a plain count over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from lineagebook.llm import collocations


def plain(rows, top, support):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in frequent.items()):
                continue
            score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -s))
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    r = random.Random(3)
    words = ["new", "York", "city", "of", "the", "É", "ß", "a b", "hall", "x", "#", "rare"]
    rows = [(r.choice(["en", "en", "fr", None]), "".join(r.choice(words) + r.choice([" ", " ", " ", "\t ", ", ", "\n", ". "])
                                                         for _ in range(r.randint(0, 60)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("xx", "too few words"), ("en", "new York city hall " * 3000), ("fr", " ... \r\n")]
    docs = spark.createDataFrame([(*x, "kept") for x in rows], "lang string, text string, score string").repartition(7)
    for top, support in ((50, 10), (5000, 2)):
        assert sorted(map(tuple, collocations.collocations(docs, top, support).collect())) == plain(rows, top, support)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string"), 10).collect() == []
