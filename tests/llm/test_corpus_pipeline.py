"""The corpus pipeline on a few made-up documents."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioubdglmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = {i: prose(80) for i in range(100)}
    texts |= {i: (rng.choice(words) + " ") * 60 for i in range(100, 130)}
    texts[200] = texts[5].replace(" ", "\n")
    texts[201] = texts[6] + " more"
    leak = prose(30)
    texts[202] = f"{prose(50)} {leak} {prose(50)}"
    rows = [(i, t, "en", "made up", len(t)) for i, t in texts.items()] + [(300, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, int(i < 100), 0) for i in range(0, 130, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    found = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [*range(100), 300]
    assert found[300] == [] and len(found[0]) >= 80
