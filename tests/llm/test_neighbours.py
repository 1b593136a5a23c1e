"""Test graph-based approximate nearest neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from casetally.llm import neighbours, queries
from casetally.llm.proximity_graph import NO_NODE, robust_prune

SCHEMA = "vec_id long, embedding array<double>"


def exact_nearest_neighbours(vectors, query_id, k):
    scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
    ranked_ids = [
        i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
    ]
    return [(query_id, rank, i, scores[i]) for rank, i in enumerate(ranked_ids[:k], 1)]


def share_found(rows, vectors, query_ids, k):
    expected = {
        (q, i, score)
        for query_id in query_ids
        for q, _, i, score in exact_nearest_neighbours(vectors, query_id, k)
    }
    assert len(rows) == len(expected)
    return len(
        expected & {(row.query_id, row.vec_id, row.score) for row in rows}
    ) / len(expected)


def test_pruning_prefers_diverse_neighbour_over_closer_near_duplicate():
    angles = np.array([0, 0.30, 0.31, -0.5])
    points = np.c_[np.cos(angles), np.sin(angles)].astype(np.float32)
    edges = robust_prune(points, np.array([0]), np.array([[2, NO_NODE, 3, 1]]), 3, 1.2)
    assert edges.tolist() == [[1, 3, NO_NODE]]


@pytest.mark.parametrize("shape", ["uniform", "lengths", "clusters"])
def test_recall_across_shards(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(9_000, 48))
    if shape == "lengths":
        vectors *= rng.lognormal(sigma=0.5, size=(9_000, 1))
    if shape == "clusters":
        vectors = (
            rng.normal(size=(60, 48))[rng.integers(60, size=9_000)] + 0.05 * vectors
        )
        vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = neighbours.build_index(df, shard_values=250_000)
    query_df = df.filter("vec_id % 100 = 0")
    hits = neighbours.search(index, query_df, 20, block_values=2_000)
    recall = share_found(hits.collect(), vectors, range(0, 9_000, 100), 20)
    assert (
        index.n_shards == 2
        and index.nodes.selectExpr("sum(size(ids))").first()[0] == 9_000
    )
    assert recall >= 0.95 and neighbours.compute_recall(
        index, query_df, hits, 20
    ) == pytest.approx(recall)


def test_tuned_beam_width_gives_recall_near_target(spark):
    vectors = np.random.default_rng(2).normal(size=(6_000, 48))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = neighbours.build_index(df, shard_values=150_000, degree=8)
    query_df = df.filter("vec_id % 20 = 0")
    beam_widths = []
    for target in (0.7, 0.95):
        beam_widths.append(
            neighbours.tune_beam_width(
                index, query_df, 10, target_recall=target, least=11
            )
        )
        hits = neighbours.search(index, query_df, 10, beam=beam_widths[-1]).collect()
        assert (
            target - 0.02
            < share_found(hits, vectors, range(0, 6_000, 20), 10)
            < target + 0.15
        )
    assert 11 < beam_widths[0] < beam_widths[1] < len(vectors) / index.n_shards


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    vectors = np.array([[1.0, 0], [1, 0], [1, 5], [-3e30, 1], [1, 0]])
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = list(enumerate([*vectors.tolist(), *invalid_vectors, [1.0] * 3]))
    rows += [(2, [1.0, 5.0]), (None, [9.0, 9.0])]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS id", "2 AS score")
    index = neighbours.build_index(df)
    hits = neighbours.search(index, df, 20).collect()
    assert neighbours.tune_beam_width(index, df, 20, least=21) == 21
    assert sorted(hits) == [
        hit
        for query_id in range(5)
        for hit in exact_nearest_neighbours(vectors, query_id, 20)
    ]


def test_multiple_shards_per_task_match_brute_force(spark):
    vectors = (
        np.random.default_rng(1).normal(size=(900, 8)).astype(np.float32).astype(float)
    )
    vectors[::3] = vectors[0]
    schema = SCHEMA.replace("double", "float")
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), schema)
    index = neighbours.build_index(df, shard_values=600)
    query_df = df.filter("vec_id % 10 = 0")
    hits = neighbours.search(
        index, query_df, 5, block_values=20, shards_per_task=5
    ).collect()
    assert index.n_shards == 12 and dict(index.nodes.dtypes)["vector"] == "array<float>"
    assert sorted(hits) == [
        hit
        for q in range(0, 900, 10)
        for hit in exact_nearest_neighbours(vectors, q, 5)
    ]


@pytest.mark.parametrize("dimension", [64, 768])
def test_clustered_queries_probe_small_fraction_of_shards(spark, dimension):
    rng, n_rows = np.random.default_rng(3), 4_800
    centroids = rng.normal(size=(96, dimension))
    vectors = centroids[rng.integers(96, size=n_rows)] + 0.5 * rng.normal(
        size=(n_rows, dimension)
    )
    df = spark.createDataFrame(
        pa.table({"vec_id": range(n_rows), "embedding": list(vectors)})
    )
    index = neighbours.build_index(df, shard_values=200 * dimension)
    query_df = df.filter("vec_id % 20 = 0")
    probes = neighbours.tune_probes(index, query_df, 10)
    hits = neighbours.search(index, query_df, 10, beam=32, probes=probes).collect()
    assert share_found(hits, vectors, range(0, n_rows, 20), 10) >= 0.95

    routing_df = query_df.selectExpr(
        "vec_id AS id", "embedding AS vector", f"{dimension} AS dimension"
    )
    avg_shards = (
        index.routes.with_shards(routing_df, probes, 11)
        .selectExpr("avg(size(shards))")
        .first()[0]
    )
    assert index.n_shards == 24 and avg_shards < index.n_shards / 5


def test_routing_balances_duplicates_and_returns_enough_candidates(spark):
    vectors = np.random.default_rng(4).normal(size=(900, 8))
    vectors[::3] = 10 * vectors[0]
    rows_2d = [(-n, [float(n), 1.0]) for n in (10, 11, 12)]
    df = spark.createDataFrame([*enumerate(vectors.tolist()), *rows_2d], SCHEMA)
    index = neighbours.build_index(df, shard_values=610)
    query_df = df.filter("vec_id % 10 = 0")
    sizes = (
        index.nodes.selectExpr("shard", "size(ids) AS n")
        .groupBy("shard")
        .sum("n")
        .collect()
    )
    assert (
        len(sizes) == 12
        and sum(n for _, n in sizes) == 903
        and max(n for _, n in sizes) < 110
    )

    hits = sorted(neighbours.search(index, query_df, 150, probes=1).collect())
    assert [hit for hit in hits if hit[0] < 0] == [
        (-10, 1, -12, 121),
        (-10, 2, -11, 111),
    ]
    assert [hit for hit in hits if hit[0] == 30] == exact_nearest_neighbours(
        vectors, 30, 150
    )
    assert len(hits) == 2 + 90 * 150
    assert neighbours.tune_probes(index, query_df.limit(0), 5) == 1


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    index = neighbours.build_index(empty_df)
    assert neighbours.search(index, empty_df, 3).count() == 0
    assert neighbours.tune_beam_width(index, empty_df, 3, least=7) == 7


def test_nearest_embeddings_query_recall(spark, sample_dir):
    embedding_rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in embedding_rows])
    hits = queries.nearest_embeddings(spark, sample_dir).collect()
    assert share_found(hits, vectors, range(0, len(vectors), 20), 20) >= 0.95
