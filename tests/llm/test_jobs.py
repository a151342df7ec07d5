"""Every job over one small folder of tables: its columns, a row per input row, and what is held out from learning."""

import random
import zlib

import pytest

from touchline.llm import jobs

IDS = range(1, 121)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(8)
    texts = [(i, " ".join(f"word{rng.randint(0, 60)}" for _ in range(40)) + " badword" * (i % 4 == 0)) for i in IDS]
    docs = [(i, text, "en", f"s{i % 3}", len(text), 0, 0) for i, text in texts] + [(121, None, None, None, None, 0, 0), (122, "", "", "", 0, 0, 0)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, score int, cluster int"
    spark.createDataFrame(docs, columns).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in IDS], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, texts[0][1]), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8)], i % 2) for i in IDS] + [(121, None, 1), (122, [0.0] * 8, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    return root


@pytest.mark.parametrize("job, columns", [
    (jobs.toxicity, "doc_id held_out score predicted"),
    (jobs.near_duplicate_documents, "doc_id fingerprint component_id"),
    (jobs.near_duplicate_vectors, "vec_id n_links component_id kept"),
    (jobs.token_totals, "doc_id n_tokens"),
    (jobs.personal_data_spans, "doc_id n_email n_ip n_card n_phone base_sha256 spans"),
    (jobs.repeated_lines, "doc_id n_lines n_dropped kept_sha256"),
    (jobs.source_mix_words, "doc_id size source_size target taken"),
    (jobs.language_model_scores, "doc_id held_out n_tokens n_known train_tokens base_score score"),
    (jobs.rearranged_documents, "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256"),
    (jobs.benchmark_like_documents, "doc_id n_features weight score rank"),
    (jobs.secret_spans, "doc_id n_assign n_access n_hex base_sha256 spans"),
])
def test_job_returns_a_row_for_every_row(spark, folder, job, columns):
    result = job(spark, folder)
    assert set(columns.split()) <= set(result.columns)
    rows = result.collect()
    assert sorted(r[0] for r in rows) == [*IDS, 121, 122]
    if "held_out" in result.columns:
        folds = 4 if job is jobs.toxicity else 7
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == 2) for r in rows)
        assert len({r.held_out for r in rows}) == 2
    if job is jobs.toxicity:
        assert all(r.predicted == (r.doc_id in IDS and r.doc_id % 4 == 0) and 0 <= r.score <= 1 for r in rows)


def test_held_out_labels_teach_nothing(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    turned = labels.withColumn("toxic", (jobs.held_out() != (labels.toxic == 1)).cast("int"))
    assert jobs.toxicity_lexicon(docs, labels) == jobs.toxicity_lexicon(docs, turned)


def test_searches_and_packing_cover_their_tables(spark, folder):
    found = jobs.vector_neighbours(spark, folder).collect()
    assert sorted((r.query_id, r["rank"]) for r in found) == [(q, k) for q in IDS if q % 20 == 0 for k in range(1, 21)]
    assert {r.doc_id for r in jobs.packed_sequences(spark, folder).collect()} >= set(IDS)
