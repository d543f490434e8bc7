"""All stages in a row, over made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = {"xx": "the and with that from over house river stone".split(), "yy": "über größe schön für nicht wald straße käse tür".split()}


def written(spark, folder, docs, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_out_what_it_should(spark, odd_docs, tmp_path):
    r = random.Random(10)
    text = lambda lang, n=80: " ".join(r.choice(WORDS[lang]) + r.choice("abcdefgh") + r.choice("klmnop") for _ in range(n))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    rows += [(200, rows[0][1] + " one more word", "xx"), (201, text("xx") + "\nthe same line\n" + text("xx"), "xx"),
             (202, text("yy") + "\nthe same line", "yy"), (203, "12 34 ½ ② 56", "xx"), (204, text("xx") + " " + text("xx", 30), "xx")]
    item = " ".join(rows[-1][1].split()[-30:])
    docs = spark.createDataFrame([(*x, "web", len(x[1]), "kept", 0.0) for x in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, _lines string, score double")
    docs = docs.unionByName(odd_docs.selectExpr("doc_id + 1000 doc_id", "text", "'xx' lang"), allowMissingColumns=True)
    folder = written(spark, tmp_path / "tables", docs, [(1, item), (2, None)])
    seen, left = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, left = left, corpus_pipeline.cut_lineage(stage(spark, left, folder))
        seen[name] = left
        assert name == "packing" or left.schema == before.schema
    ids = {name: {x.doc_id for x in found.select("doc_id").collect()} for name, found in seen.items()}
    assert {203, 1001, 1002, 1003}.isdisjoint(ids["language identification"]) and 200 in ids["language identification"]
    texts = {x.doc_id: x.text for x in seen["line dedup"].collect()}
    assert "the same line" in texts[201] and "the same line" not in texts[202]
    assert {0, 200} & ids["near-duplicate removal"] == {0}
    assert 204 in ids["near-duplicate removal"] and 204 not in ids["benchmark decontamination"]
    assert ids["packing"] == ids["benchmark decontamination"] >= set(range(120))
    assert {x.score for x in seen["benchmark decontamination"].where("doc_id < 120").collect()} == {0.0}


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.run(spark, written(spark, tmp_path / "tables", docs, [])).isEmpty()
