"""The corpus pipeline removes what its stages reject and packs all that is left."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = [{r["doc_id"] for r in docs.select("doc_id").collect()}]
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append({r["doc_id"] for r in docs.select("doc_id").distinct().collect()})
        assert docs.columns == columns or number == len(corpus_pipeline.STAGES) - 1
    harmless, good, different, mixed, packed = kept[1:]
    assert kept[0] > harmless > good > different == mixed == packed
    toxic = {i for i, r in labels.items() if r["toxic"] == 1}
    assert len(toxic & harmless) <= 0.05 * len(toxic)
    clean = {i for i, r in labels.items() if r["toxic"] == 0}  # most documents have no label
    assert len(clean - harmless) <= 0.01 * len(clean)
    lengths = docs.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert lengths.where("n > 4096 OR n <> end").count() == 0
