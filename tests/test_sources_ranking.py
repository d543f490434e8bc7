"""Sources (pages, the release file rule, CSV round trips) and skew-safe numbering."""

from __future__ import annotations

import os
import random
import tempfile
from html.parser import HTMLParser

from pyspark.sql import Window
from pyspark.sql import functions as F

from lineagebook.operators.ranking import sequence_within
from lineagebook.sources import pages as P
from lineagebook.sources.csv import read_register_csv, write_csv
from lineagebook.sources.tables import Tables


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__()
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href":
                    self.hrefs.append(v)


def brute_force_hrefs(html: str) -> list[str]:
    p = _Anchors()
    p.feed(html)
    return p.hrefs


def test_extract_links_matches_a_parser(spark, sf001):
    pages = Tables(spark, sf001).index_pages()
    got = {}
    for r in P.extract_links(pages).orderBy("page_id", "anchor_index").collect():
        got.setdefault(r["page_id"], []).append(r["href"])
    for r in pages.collect():
        assert got.get(r["page_id"], []) == brute_force_hrefs(r["html"])


def test_extract_links_odd_markup(spark):
    # A page made up for the test: quoting styles, a comment, a script, an anchor without href.
    html = ("<a href='one'>1</a><!-- <a href=\"hidden\"> --><a class=x href=two>2</a>"
            "<script>var s = '<a href=\"no\">';</script><a name=n>3</a><A HREF=\"Three \">4</a>"
            "<abbr href=\"not-a\">5</abbr><a title=\"a > b\" href=\"/x.xlsx\">6</a>"
            "<a title='see href=/old here' data-href=no href=\"/new\">7</a><a title=\"x\"href='/near'>8</a>")
    df = spark.createDataFrame([(1, html)], "page_id bigint, html string")
    got = [r["href"] for r in P.extract_links(df).orderBy("anchor_index").collect()]
    assert got == ["one", "two", "Three ", "/x.xlsx", "/new", "/near"] == [h for h in brute_force_hrefs(html) if h != "hidden" and h != "no"]


def test_release_file_rule(spark):
    pre = "https://files.example.org/uploads/attachment/"
    urls = [pre + "522542/a.xlsx", pre + "522543/b.xlsx", pre + "1000000/c.xlsx", pre + "920755/all.xlsx",
            pre + "507165/early.xlsx", pre + "1422543/method.pdf", "/relative/522999.xlsx", pre + "x/d.xlsx",
            pre + "1000000/c.xlsx"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = sorted(r["url"] for r in P.select_release_files(df).collect())
    assert got == sorted([pre + "522543/b.xlsx", pre + "1000000/c.xlsx", pre + "507165/early.xlsx"])


def test_register_csv_round_trip_keeps_blank_status(spark, sf001):
    reg = Tables(spark, sf001).school_register().drop("_ord")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_csv(reg, os.path.join(folder, "register"))
    back = read_register_csv(spark, os.path.join(folder, "register")).drop("_ord")
    # Blank text reads back as NULL, but a status, blank or missing, as ''.
    text = [f.name for f in reg.schema.fields if f.dataType.simpleString() == "string"]
    status = "establishment_status_name"
    norm = reg.select(*[F.coalesce(status, F.lit("")).alias(c) if c == status else F.nullif(F.col(c), F.lit("")).alias(c) if c in text
                        else F.col(c) for c in reg.columns])
    assert norm.exceptAll(back.select(*reg.columns)).count() == 0
    assert back.exceptAll(norm).count() == 0
    assert back.where(F.col("establishment_status_name") == "").count() == \
        reg.where(F.col("establishment_status_name") == "").count()


def test_sequence_within_matches_row_number_under_skew(spark):
    rnd = random.Random(7)
    rows = [(0 if rnd.random() < 0.4 else rnd.randint(1, 50), rnd.randint(0, 30), i) for i in range(3000)]
    rows += [(None, 1, 10_000 + i) for i in range(20)]
    df = spark.createDataFrame(rows, "k bigint, v int, id long").repartition(7)
    got = sequence_within(df, ["k"], [F.col("v").desc(), F.col("id")], "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(F.col("v").desc(), "id")))
    assert got.select("id", "n").exceptAll(want.select("id", "n")).count() == 0
    assert got.count() == df.count()


def test_edges_from_csv_extracts_equal_edges_from_parquet(spark, sf001):
    from lineagebook.plans.links import successor_edges
    from lineagebook.sources.csv import read_links_csv
    t = Tables(spark, sf001)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # One part file each, so stored order survives the round trip.
    write_csv(t.school_links().drop("_ord").coalesce(1), os.path.join(folder, "links"))
    write_csv(t.school_register().drop("_ord").coalesce(1), os.path.join(folder, "register"))
    from_csv = successor_edges(read_links_csv(spark, os.path.join(folder, "links")),
                               read_register_csv(spark, os.path.join(folder, "register")))
    from_parquet = successor_edges(t.school_links(), t.school_register())
    assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, from_parquet.collect()))
    assert t.school_register().where(F.col("establishment_status_name") == "").count() > 0
