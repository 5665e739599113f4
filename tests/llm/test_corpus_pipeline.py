"""The corpus pipeline over rows made up here, with ids that are missing or repeated."""

import random

import corpus_pipeline


def test_stages_decide_by_row(spark, scratch):
    rng = random.Random(3)
    good = lambda: " ".join(f"good{rng.randrange(300)}" for _ in range(60))
    bad = lambda: " ".join(f"bad{rng.randrange(300)}" for _ in range(60))
    rows = [(i, good() if i % 2 else bad()) for i in range(400)]
    shared, twice, copied, near = good(), good(), good(), good()
    odd = [(1000, shared), (1000, bad()), (1001, twice), (1001, twice), (None, good()), (None, good()), (None, bad())]
    # An id on a copy and on a text of its own, and the same for a near copy.
    odd += [(1002, copied), (1003, copied), (1002, good()), (1004, near), (1005, near + " more"), (1005, good())]
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in rows + odd], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i, _ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    stayed = [(r.doc_id, r.text) for r in spark.read.parquet(f"{scratch}/2").collect()]
    gone = [(1002, copied), (1005, near + " more")]
    expected = [(i, text) for i, text in rows + odd if text.startswith("good") and (i, text) not in gone]
    expected.remove((1001, twice))
    assert sorted(stayed, key=key) == sorted(expected, key=key)
    assert docs.columns == ["doc_id", "text", "lang", "source"]
    assert {(r.doc_id, r.text) for r in docs.collect()} == set(expected)


def test_extra_columns_pass_through_whatever_their_names(spark, scratch):
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[i : i + 90]), "en", "a", i, f"copy {i}", -i, "row") for i in range(0, 300, 30)]
    columns = "doc_id long, text string, lang string, source string, copies int, copy string, row_key int, document string"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/stage-{number}")
        docs = spark.read.parquet(f"{scratch}/stage-{number}")
    assert docs.columns == [c.split()[0] for c in columns.split(", ")]
    assert {tuple(r) for r in docs.collect()} <= set(rows) and docs.count() > len(rows)


def test_pipeline_over_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
