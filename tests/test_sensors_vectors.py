"""Sensor ingestion across restarts, forecasts and the embedding SVD."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.vectors import low_rank_summary
from quarry.plans import reviews as R
from quarry.sources.tables import load


def test_low_rank_matches_numpy(spark, sf_dir):
    got = R.embedding_low_rank_job(spark, sf_dir, k=4).orderBy("component").collect()
    x = np.vstack([np.array(r.embedding, dtype=float)
                   for r in load(spark, sf_dir, "embeddings").select("embedding").collect()])
    s = np.linalg.svd(x, compute_uv=False)
    for i, r in enumerate(got):
        assert r.singular_value == pytest.approx(s[i], rel=1e-6)
        assert r.energy == pytest.approx((s[: i + 1] ** 2).sum() / (s ** 2).sum(), rel=1e-6)
        assert r.rel_error == pytest.approx(np.sqrt((s[i + 1:] ** 2).sum() / (s ** 2).sum()), rel=1e-6)


def test_similar_embeddings_brute_force(spark, sf_dir):
    emb = load(spark, sf_dir, "embeddings")
    got = R.similar_embeddings(emb, seeds=[int(emb.agg(F.min("vec_id")).first()[0])], k=5).orderBy("rank").collect()
    rows = emb.collect()
    seed = min(rows, key=lambda r: r.vec_id)
    a = np.array(seed.embedding, dtype=float)
    sims = []
    for r in rows:
        if r.vec_id == seed.vec_id:
            continue
        b = np.array(r.embedding, dtype=float)
        sims.append((-(a @ b) / (np.linalg.norm(a) * np.linalg.norm(b)), r.vec_id))
    want = [v for _, v in sorted(sims)[:5]]
    assert [r.vec_id for r in got] == want


def test_vectors_of_another_length_are_an_error(spark):
    # Two partitions, so that each is sound by itself.
    mixed = spark.createDataFrame([([1.0, 2.0],)], "v array<double>").union(spark.createDataFrame([([1.0, 2.0, 3.0],)], "v array<double>"))
    with pytest.raises(Exception, match="different lengths"):
        low_rank_summary(mixed, "v", 2).collect()
