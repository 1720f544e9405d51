"""Centroid clustering against plain k-means on made-up vectors."""

import hashlib

import numpy as np
import pytest

from retail_pulse.llm import centroids


def plain_clusters(rows, clusters, rounds, size, scale):
    kept = [(i, np.floor(np.array(v, np.float64) * scale).astype(int)) for i, v in rows
            if v is not None and len(v) == size and None not in v and np.isfinite(v).all()]
    first = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v.tolist()) for i, v in kept)[:clusters]
    centres, v = np.array([x for _, x in first]), np.array([x for _, x in kept])
    for turn in range(rounds + 1):
        distance = ((v[:, None] - centres) ** 2).sum(axis=2)
        own = distance.argmin(axis=1)
        for c in range(len(centres)) if turn < rounds else ():
            if (own == c).any():
                centres[c] = v[own == c].sum(axis=0) // (own == c).sum()
    least = distance.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return sorted((i, int(c), int(d), int(least[own == c].sum()), int(least.sum()), digest[c]) for (i, _), c, d in zip(kept, own, least))


@pytest.mark.parametrize("clusters", [1, 2, 9, 900])
def test_clusters(spark, clusters):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (400, 5)) + rng.normal(size=(400, 5)) * (rng.random((400, 1)) < 0.5)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500 + i, vectors[3].tolist()) for i in range(60)]
    rows += [(600, None), (601, []), (602, [1.0] * 4), (603, [1.0, None, 1.0, 1.0, 1.0]), (604, [float("nan")] * 5), (605, [float("-inf")] * 5), (0, vectors[0].tolist())]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, v string, cluster int").repartition(3)
    rows = [(r.vec_id, r.embedding) for r in table.collect()]  # as 32-bit numbers
    found = sorted(tuple(r) for r in centroids.cluster(table, clusters, 4, size=5, scale=4).collect())
    assert found == plain_clusters(rows, clusters, 4, 5, 4)
    assert centroids.cluster(table.limit(0), clusters, size=5).count() == 0


def test_components_beyond_exact_distances_are_an_error(spark):
    table = spark.createDataFrame([(1, [1e30])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        centroids.cluster(table, size=1).collect()


def test_most_distances_are_skipped(monkeypatch):
    """After the first round, far fewer vectors are compared with all centroids than there are."""
    rng = np.random.default_rng(5)
    v = (rng.integers(0, 20, (3000, 1)) * 1000 + rng.integers(0, 100, (3000, 4))).astype(np.int64)
    computed = []
    plain = centroids.Centroids.distance
    monkeypatch.setattr(centroids.Centroids, "distance", lambda self, v, c: computed.append(len(v)) or plain(self, v, c))
    points = v[:20] + 1
    state = (np.zeros(3000, np.int32), np.ones(3000, np.int32), np.full(3000, np.inf), np.zeros(3000))
    state = centroids.Centroids(v[:20]).assign(v, *state)
    computed.clear()
    moved = centroids.Centroids(points, v[:20])
    first, *_ = moved.assign(v, *state)
    assert sum(computed) < 3000 * 20 / 4
    assert (first == ((v[:, None] - points) ** 2).sum(axis=2).argmin(axis=1)).all()
