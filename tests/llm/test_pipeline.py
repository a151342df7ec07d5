"""The whole pipeline on a small made-up corpus."""

import random

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    rng = random.Random(6)
    docs, labels = [], []
    for i in range(300):
        lines = [" ".join(f"w{rng.randint(0, 2000)}" for _ in range(30)) for _ in range(4)] + ["a footer on every page"]
        if i % 5 == 0:
            lines[1] += " mudhead grubface mudhead"
        text = "\n".join(lines)
        docs.append((i, text, "en", f"s{i % 3}", len(text)))
        labels.append((i, 1, int(i % 5 == 0)))
    docs += [(1000 + i, docs[1][1], "en", "s0", docs[1][4]) for i in range(5)] + [(2000, None, None, None, None)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    frame, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, frame, str(tmp_path))
        assert after.columns == frame.columns
        frame = spark.createDataFrame(after.collect(), frame.schema)
        ids.append({r.doc_id for r in frame.collect()})
    toxic = {i for i in range(0, 300, 5)}
    assert not ids[0] & toxic and ids[0] == {d[0] for d in docs} - toxic
    assert ids[1] == ids[0]
    # The copies lost all their lines to the first one, so they and the NULL text are one group of empty texts.
    assert ids[2] == ids[0] - {1001, 1002, 1003, 1004, 2000}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == ids[3]
