"""The corpus pipeline's stages on one table with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_keeps_columns_and_clean_documents(spark, make_docs, write_tables):
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("aeioulrstn") for _ in range(pick.randint(2, 8)))
    clean = [" ".join(word() for _ in range(120)) + "." for _ in range(60)]
    junk = [" ".join(word() + "$$%" for _ in range(120)) for _ in range(20)]
    docs = make_docs(clean + junk + [clean[0], None, ""])
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(0, 80, 2)], "doc_id long, quality int, toxic int")
    folder = write_tables(documents=docs, labels=labels)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "score", "kept", "length"]
    assert {r.doc_id for r in docs.collect()} == set(range(60))
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(range(60))


def test_rules_need_one_python_process_per_task(spark, make_docs, write_tables, capsys):
    docs = make_docs(["a tale of two cities"] * 3)
    folder = write_tables(documents=docs, labels=spark.createDataFrame([(0, 1)], "doc_id long, quality int"))
    corpus_pipeline.keep_rule_abiding(spark, docs, folder).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
