"""The corpus pipeline, stage by stage, over tables with nulls, repeated rows and clashing columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ctrflow.llm import decontamination
from ctrflow.session import work_path


def test_every_stage_does_its_work_on_odd_rows(spark, odd_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("_row", F.lit("own")).withColumn("_key", F.lit("own"))
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, path = docs, work_path(spark, "stage")
        stage(spark, docs, odd_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        sizes.append(docs.count())
        if name != "piece encoding":
            assert docs.columns == columns and docs.filter("_row != 'own' or _key != 'own'").count() == 0
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[2] > sizes[4] == sizes[5] > 0.5 * sizes[0]
    items = spark.read.parquet(f"{odd_dir}/benchmark.parquet")
    assert decontamination.find_passages(before, items).filter("n_hit > 0").count() == 0
    assert docs.filter("not restored").count() == 0
