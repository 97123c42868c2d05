"""Whitening and clusters against NumPy and a plain search."""

import hashlib

import numpy as np
import pytest

from flowpanel.llm import centroids, queries, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


@pytest.fixture
def embeddings(spark):
    """Made-up vectors of 64 entries with two strong directions, repeated rows and unusable ones."""
    rng = np.random.default_rng(3)
    strong = rng.standard_normal((300, 2)) @ rng.standard_normal((2, 64))
    found = (strong + 0.3 * rng.standard_normal((300, 64))).astype(np.float32).tolist()
    found += [found[0]] * 200
    rows = [(i, v, "same name") for i, v in enumerate(found)]
    odd = [None, [None] * 64, [float("nan")] * 64, [float("inf")] * 64, [1.0, 2.0], []]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA), np.floor(64 * np.array(found)).astype(np.int64)


def test_whitening_equals_numpy(embeddings):
    table, x = embeddings
    kept = whitening.whole_vectors(table)
    model, distinct = whitening.fit_whitening(kept, components=6)
    fitted = np.unique(x, axis=0) + whitening.SHIFT
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert model.n == len(fitted)
    np.testing.assert_allclose(model.eigenvalues, values[::-1][:6], rtol=1e-12)
    assert model.total_variance == pytest.approx(values.sum())
    found = whitening.whitened_components(kept, model, "vec_id").orderBy("vec_id").toPandas()
    assert found["vec_id"].tolist() == list(range(500))
    expected = (x + whitening.SHIFT - fitted.mean(axis=0)) @ directions[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    np.testing.assert_allclose(np.abs(np.stack(found["whitened"])), np.abs(expected), atol=1e-8)
    n, sums = len(fitted), fitted.sum(axis=0).tolist()
    assert found["deviation"][7] == sum((n * v - s) ** 2 for v, s in zip((x[7] + whitening.SHIFT).tolist(), sums))
    assert whitening.identity_error(model, distinct) < 1e-10


def test_block_grows_until_close_eigenvalues_are_certified():
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    spectrum = 1 + 1e-7 * np.arange(40)[::-1]
    matrix = basis * spectrum @ basis.T
    values, directions = whitening._leading(lambda b: matrix @ b, 40, 3, rng)
    np.testing.assert_allclose(values, spectrum[:3], rtol=1e-12)
    assert np.abs(np.abs(directions.T @ basis[:, :3]) - np.eye(3)).max() < 1e-4


def test_deviation_beyond_a_long_is_null():
    model = whitening.Whitening(10**9, np.array([0]), 1.0, np.ones(1), np.ones((1, 1)))
    assert model.deviations(np.array([[1], [5]])) == [10**18, None]


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, [0.5, 1.0], "a"), (2, [0.5, 1.0], "b")]):
        kept = whitening.whole_vectors(spark.createDataFrame(rows, SCHEMA))
        model, distinct = whitening.fit_whitening(kept)
        assert model.n == min(len(rows), 1) and not len(model.eigenvalues)
        found = whitening.whitened_components(kept, model, "vec_id").collect()
        assert [list(r.whitened) for r in found] == [[]] * len(rows)
        assert whitening.identity_error(model, distinct) == 0


def _plain_clusters(ids, x, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    found = x[order[:clusters]]
    for step in range(rounds + 1):
        squared = ((x[:, None] - found[None]) ** 2).sum(axis=-1)
        cluster = squared.argmin(axis=1)
        if step < rounds:
            found = np.array([
                x[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else found[c]
                for c in range(len(found))
            ])
    return cluster, squared.min(axis=1), found


@pytest.mark.parametrize("clusters", [1, 5, 16])
def test_clusters_equal_a_plain_search(embeddings, clusters):
    table, x = embeddings
    found, means = centroids.cluster_vectors(table, clusters=clusters)
    found = found.orderBy("vec_id").toPandas()
    cluster, distance, expected = _plain_clusters(range(500), x, clusters, 3)
    assert found["vec_id"].tolist() == list(range(500))
    assert found["cluster"].tolist() == cluster.tolist()
    assert found["distance"].tolist() == distance.tolist()
    assert means.tolist() == expected.tolist()


def test_pivot_bounds_rule_out_far_centroids_only():
    rng = np.random.default_rng(8)
    groups = rng.integers(-(10**6), 10**6, (12, 64))
    x = np.repeat(groups, 50, axis=0) + rng.integers(-3, 4, (600, 64))
    pivots = centroids._pivot_pairs(groups)
    cluster, distance = centroids.nearest(x, centroids._distances(x, pivots), groups, pivots)
    assert cluster.tolist() == np.repeat(np.arange(12), 50).tolist()
    assert distance.tolist() == ((x - groups[cluster]) ** 2).sum(axis=1).tolist()


def test_no_vectors_no_clusters(spark):
    found, means = centroids.cluster_vectors(spark.createDataFrame([(1, None, "a")], SCHEMA))
    assert found.columns == ["vec_id", "cluster", "distance"] and not found.collect() and not len(means)


def test_too_large_entries_raise_an_error(spark):
    table = spark.createDataFrame([(1, [1e9] * 64, "a")], SCHEMA)
    with pytest.raises(Exception, match="no exact distance"):
        centroids.cluster_vectors(table)


def test_sums_of_whole_numbers_are_exact(spark):
    table = spark.createDataFrame([([2**53, 1],), ([1, 1],)], "x array<long>")
    total = vectors.summed(table, lambda b: vectors.as_matrix(b, "x").sum(axis=0)[None, :], (1, 2), int)
    assert total.tolist() == [[2**53 + 1, 2]]


def test_queries_keep_their_columns_on_odd_vectors(spark, data_root):
    folder = f"{data_root}/odd"
    vectors_kept = queries.read_table(spark, folder, "embeddings").where("embedding is not null").count()
    whitened = queries.whitened_embeddings(spark, folder)
    assert whitened.count() == 16 * vectors_kept
    assert queries.embedding_clusters(spark, folder).count() == vectors_kept
