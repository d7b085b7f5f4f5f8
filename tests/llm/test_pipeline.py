import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import ODD, SF


@pytest.mark.parametrize("tables", [SF, ODD])
def test_every_stage_takes_effect(spark, tables):
    docs = raw = spark.read.parquet(f"{tables}/documents.parquet")
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert set(docs.columns) == set(raw.columns)
        sizes.append(docs.count())
    assert raw.count() > sizes[0] > sizes[1] >= sizes[2]
    assert docs.select("doc_id").distinct().count() == sizes[2] < sizes[3]
    shares = {r.lang: r.n for r in docs.groupBy("lang").agg(F.sum(F.size(F.split("text", r"\s+"))).alias("n")).collect()}
    assert shares["en"] / sum(shares.values()) == pytest.approx(corpus_pipeline.TARGETS["en"], abs=0.05)


def test_run_on_empty_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
