"""The corpus pipeline and its stages."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_encodes_the_mix(spark, small_root):
    result = corpus_pipeline.run(spark, small_root)
    assert {"doc_id", "n_tokens", "token_ids"} <= set(result.columns)
    assert result.where("n_tokens != size(token_ids)").count() == 0 < result.count()
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "line dedup", "near duplicates", "source mix", "encoding"]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]], ids=lambda stage: stage.__name__)
def test_stages_keep_odd_rows_and_foreign_columns(spark, small_root, odd_docs, stage):
    kept = stage(spark, odd_docs, small_root)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    assert rows and {(r["score"], r["a.b"], r["derived"]) for r in rows} == {("mine", 1, 2)}
    assert stage(spark, odd_docs.limit(0), small_root).count() == 0


def test_encoding_takes_odd_rows(spark, small_root, odd_docs):
    assert corpus_pipeline.encode(spark, odd_docs, small_root).count() == 9
    assert corpus_pipeline.encode(spark, odd_docs.where(F.lit(False)), small_root).count() == 0
