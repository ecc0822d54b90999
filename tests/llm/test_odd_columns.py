"""Columns named like the operators' own, and very large vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrflow.llm import decontamination, language, near_duplicates, repeats, vector_search

ODD = ["_row", "_key", "_text", "_places", "_open", "_found", "_content", "_in0", "_in1"]


@pytest.fixture(scope="module")
def crowded(spark, prose):
    rows = [(i, prose(i % 7, 60), "en") for i in range(9)] + [(None, None, None), (20, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return docs.select("*", *(F.concat(F.lit(c), F.coalesce(F.col("doc_id"), F.lit(-1))).alias(c) for c in ODD))


def test_clashing_columns_keep_their_values(spark, crowded):
    items = spark.createDataFrame([(1, "nothing of the kind")], "item_id long, text string")
    model = language.learn_languages(crowded.limit(0))
    for made in (near_duplicates.keep_one_of_each(crowded), repeats.remove_repeats(crowded),
                 decontamination.drop_contaminated(crowded, items), language.identify_languages(crowded, model)):
        rows = made.collect()
        assert rows and set(crowded.columns) <= set(made.columns)
        assert all(r[c] == f"{c}{-1 if r.doc_id is None else r.doc_id}" for r in rows for c in ODD)


def test_large_vectors_are_searched_like_small_ones(spark):
    made = np.random.default_rng(8).normal(size=(500, 8)).astype(np.float32) * np.float32(1e20)
    vectors = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(made)], "vec_id long, embedding array<float>")
    found = vector_search.search_index(vector_search.build_index(vectors, shard_rows=250), vectors.filter("vec_id % 25 = 0")).collect()
    hits = 0
    for query in range(0, 500, 25):
        apart = np.sqrt(((made.astype(float) - made[query].astype(float)) ** 2).sum(1))
        apart[query] = np.inf
        hits += len(set(np.argsort(apart)[:10].tolist()) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 200
