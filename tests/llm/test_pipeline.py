"""Each stage of the corpus pipeline takes effect on a small corpus made for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline(spark, tmp_path):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(5000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 300))) for _ in range(400)]
    item = " ".join(rng.choices(words, k=30))
    rows = [(i, t, "en", f"s{i % 3 and 1}", len(t)) for i, t in enumerate(texts)]
    rows += [(1000, texts[5] + " more", "en", "s0", 1), (1001, texts[5], "en", "s0", 1), (1002, "too short", "en", "s0", 1),
             (1003, "again and " * 90, "en", "s0", 1), (1004, texts[6][:900] + " " + item + " " + texts[7][:900], "en", "s1", 1),
             (1005, None, None, None, None), (None, " ".join(rng.choices(words, k=90)), None, None, None)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == list(range(400)) and len(found) == 401
    assert {r.shard for r in found} == set(range(40))
    load = [sum(len(r.text) + 16 for r in found if r.shard == s) for s in range(40)]
    assert max(load) < 1.5 * min(load)
    first = [r.source for r in found if r.shard < 10]
    assert 0.25 < first.count("s0") / len(first) < 0.55

    empty = spark.createDataFrame([], columns)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, empty, str(tmp_path)).write.parquet(str(tmp_path / f"empty{number}"))
        empty = spark.read.parquet(str(tmp_path / f"empty{number}"))
        assert empty.count() == 0


def test_near_duplicates_go_row_by_row(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(6)]
    rows = [(1, texts[0], "a"), (2, texts[0] + " more", "b"),      # the second goes
            (2, texts[1], "c"),                                    # shares its id with it
            (3, texts[2], "d"), (3, texts[2], "d"), (3, texts[2], "d"),
            (None, texts[3], "e"), (9, texts[3], "f"), (None, texts[4], "g"), (None, texts[5], "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(r["node"] for r in found.collect()) == ["a", "c", "d", "f", "g", "h"]


def test_columns_that_stages_also_make_stay(spark, tmp_path):
    columns = "doc_id long, text string, source string, mix_position string, doc int"
    spark.createDataFrame([(i, f"text {i}", "s", f"p{i}", i) for i in range(50)], columns).write.parquet(str(tmp_path / "in"))
    mixed = corpus_pipeline.mix_to_weights(spark, spark.read.parquet(str(tmp_path / "in")), "")
    assert sorted(map(tuple, mixed.collect())) == [(i, f"text {i}", "s", f"p{i}", i) for i in range(50)]
    mixed.selectExpr("*", "'old' as shard", "'old' as slot").write.parquet(str(tmp_path / "mixed"))
    cut = corpus_pipeline.cut_shards(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    assert cut.columns == ["doc_id", "text", "source", "mix_position", "doc", "shard", "slot"]
    assert {r["shard"] for r in cut.collect()} == set(range(40))
