"""The whole pipeline on the smallest generated tables."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from llm.corpus import SCHEMA, odd_documents


def test_each_stage_works_on_what_the_last_one_kept(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    texts, columns = {r.doc_id: r.text for r in docs.collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, source)
        assert left.columns == columns, name
        ids = {r.doc_id for r in left.collect()}
        assert ids and ids <= {r.doc_id for r in docs.collect()}, name
        docs = left


def test_run_ends_in_the_tokens_of_kept_documents(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = corpus_pipeline.run(spark, source).collect()
    assert 0 < len(rows) < 2 * len(texts)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]


def test_tokens_keep_the_random_order_of_the_mixture(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    corpus_pipeline.mix(spark, spark.read.parquet(f"{source}/documents.parquet"), source).repartition(3).write.parquet(f"{tmp_path}/mixed")
    stored = [i for file in sorted(tmp_path.glob("mixed/*.parquet")) for i in pq.read_table(file)["doc_id"].to_pylist()]
    tokens = corpus_pipeline.write_tokens(spark, spark.read.parquet(f"{tmp_path}/mixed"), source)
    assert [r.doc_id for r in tokens.orderBy("start", "n_tokens").collect()] == stored != sorted(stored)


def test_a_stopped_run_goes_on_after_its_last_stage(spark, data_dir, monkeypatch):
    source, ran = f"{data_dir}/sf0.001", []

    def stage(name, fails=False):
        def run(spark, docs, source):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped")
            return docs.limit(5)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "input_fingerprint", lambda spark, paths: f"stopped-{id(ran)}")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, source)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b")])
    assert corpus_pipeline.run(spark, source).count() == 5 and ran == ["a", "b", "b"]
    # A finished run is not used again.
    assert corpus_pipeline.run(spark, source).count() == 5 and ran == ["a", "b", "b", "a", "b"]


@pytest.mark.parametrize("make", [odd_documents, lambda spark: spark.createDataFrame([], SCHEMA)], ids=["odd", "empty"])
def test_odd_and_empty_tables_pass_all_stages(spark, tmp_path, make):
    make(spark).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 0, 0), (None, 1, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", None), ("b", "nothing like it")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert (len(tokens) > 0) == (make is odd_documents) and all(r.n_tokens >= 1 for r in tokens)
