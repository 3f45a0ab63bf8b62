"""The whole pipeline on a few rows. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rnd = random.Random(2)
    text = lambda n: " ".join("".join(rnd.choices(["ka", "to", "mi", "ru"], k=rnd.randrange(2, 6))) for _ in range(n))
    exam, body, line = text(40), text(300), text(20)
    near = " ".join(body.split()[:150]) + "\n" + " ".join(body.split()[150:])
    rows = [(i, text(60), "xa") for i in range(20)]
    rows += [(100, None, None), (101, "123 ?", "xa"), (102, text(50) + "\n" + line, "xa"), (103, line + "\n" + text(50), "xa")]
    rows += [(104, line, None), (105, body, "xa"), (106, near, "xa"), (107, text(30) + " " + exam, "xa")]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(*r, "s", 1) for r in rows], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(20), 102, 103, 105} and all(got.values())
