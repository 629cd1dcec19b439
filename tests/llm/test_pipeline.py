"""The pipeline's stages on the documents of the smallest table, to which columns with the operators' own names are added."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from radiomap.llm import jobs

CLASHING = ["n_words", "kept", "size", "target", "copies", "source_size", "quality_score", "component_id", "rank", "place", "t", "copy_number"]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def outputs(spark, folder, tmp_path_factory):
    """The input of the first stage and the output of each."""
    path = tmp_path_factory.mktemp("stages")
    docs = jobs.table(spark, folder, "documents").withColumns({c: F.concat(F.lit(c), "doc_id") for c in CLASHING})
    found = [docs]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, found[-1], folder).write.parquet(f"{path}/{number}")
        found.append(spark.read.parquet(f"{path}/{number}"))
    return found


def test_columns_survive(outputs):
    original = {r.doc_id: tuple(r) for r in outputs[0].collect()}
    for df in outputs[1:]:
        rows = df.select(*outputs[0].columns).collect()
        assert rows and all(tuple(r) == original[r.doc_id] for r in rows)
    assert [df.columns for df in outputs[1:5]] == [outputs[0].columns] * 4


def test_each_stage_does_its_work(spark, folder, outputs):
    ids = [Counter(r.doc_id for r in df.select("doc_id").collect()) for df in outputs]
    verdicts = {r.doc_id for r in jobs.quality_rules(spark, folder).where("kept").collect()}
    assert set(ids[1]) == verdicts and len(verdicts) < len(ids[0])
    texts = [r.text for r in outputs[2].select("text").collect()]
    assert len(set(texts)) == len(texts) and set(ids[2]) <= set(ids[1])
    items = [r.text for r in jobs.table(spark, folder, "benchmark").where("length(text) > 80").collect()]
    assert not any(item in text for text in (r.text for r in outputs[3].select("text").collect()) for item in items)
    assert set(ids[4]) <= set(ids[3]) and sum(ids[4].values()) > sum(ids[3].values())
    assert ids[5] == ids[4]
    sizes = Counter(r.shard for r in outputs[5].collect())
    assert max(sizes.values()) - min(sizes.get(s, 0) for s in range(jobs.SHARDS)) <= 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_tables(spark, folder, name, stage):
    assert stage(spark, jobs.table(spark, folder, "documents").limit(0), folder).count() == 0
