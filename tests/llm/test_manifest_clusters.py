"""Merkle manifest and centroid clustering against plain versions, on small rows with odd ones among them."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tramair.llm import merkle_manifest, orchard_clusters


def digest(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root over the leaves, and each leaf's siblings before and after it on every level."""
    proofs = [[] for _ in leaves]
    nodes = [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf] += ["".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])]
        nodes = [(digest(*[d for d, _ in run]), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], proofs


@pytest.mark.parametrize("count", [1, 2, 8, 9, 63, 64, 65, 513, 700])
def test_log_positions_address_every_node(count):
    leaves = [digest(str(i)) for i in range(count)]
    height = merkle_manifest._height(count)
    log = merkle_manifest.build_log(leaves, height)
    places = [merkle_manifest.log_position(level, i, count, height)
              for level in range(height + 1) for i in range(-(-count // 8 ** level))]
    assert sorted(places) == list(range(len(log) // 64))
    root, proofs = plain_tree(leaves)
    assert log[-64:] == root
    assert merkle_manifest.leaf_proofs(log, count, height) == proofs


def test_manifest_over_several_builders_and_trees(spark, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "LEVELS", 2)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 64)
    # a tree over three stages, a small one, one of a single leaf, one without a name; columns that clash
    sizes = {"en": 4200, "fr": 70, "zz": 1, None: 9}
    rows = [(i, lang, digest(str(lang), str(i)), "x", 5) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "fr", digest("none"), "x", 5), (3, "fr", digest("fr", "3"), "x", 5)]
    table = spark.createDataFrame(rows, "id long, lang string, leaf string, root string, index long").repartition(5)
    manifest = merkle_manifest.build_manifest(table, "lang", "id")
    proven = merkle_manifest.with_proofs(manifest).withColumn("folded", merkle_manifest.fold(F.col("leaf"), F.col("proof")))
    got = proven.collect()
    trees = {lang: plain_tree([r[2] for r in sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))])
             for lang in (None, "en", "fr", "zz")}
    root, above = plain_tree([t[0] for t in trees.values()])
    assert manifest.root == root and len(got) == len(rows)
    assert all(r.root == r.folded == root and r.subroot == trees[r.lang][0] for r in got)
    want = sorted("".join(p + above[k]) for k, t in enumerate(trees.values()) for p in t[1])
    assert sorted("".join(r.proof) for r in got) == want


def test_a_changed_row_does_not_verify(spark):
    rows = spark.createDataFrame([(1, "a", "Text"), (2, "a", None), (3, None, "")], "id long, lang string, text string")
    rows = rows.withColumn("leaf", merkle_manifest.row_digest([F.col("id"), F.col("text")]))
    proven = merkle_manifest.with_proofs(merkle_manifest.build_manifest(rows, "lang", "id"))
    other = merkle_manifest.row_digest([F.col("id"), F.lower("text")])
    found = {r.id: r for r in proven.select("id", "leaf", (merkle_manifest.fold(other, F.col("proof")) == F.col("root")).alias("ok")).collect()}
    assert found[1].leaf == digest("1:1", "4:Text") and found[2].leaf == digest("1:2", "-") and found[3].leaf == digest("1:3", "0:")
    assert (found[1].ok, found[2].ok, found[3].ok) == (False, True, True)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "id long, lang string, leaf string")
    assert merkle_manifest.with_proofs(merkle_manifest.build_manifest(empty, "lang", "id")).count() == 0
    assigned, clusters = orchard_clusters.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert assigned.count() == clusters.count() == 0


def test_search_finds_the_nearest_centroid_and_the_smaller_on_ties():
    draw = np.random.default_rng(3)
    centroids = draw.integers(-3, 4, (30, 3))
    centroids[7] = centroids[2]
    vectors = draw.integers(-4, 5, (3000, 3))
    cluster, distance = orchard_clusters.nearest_centroids(vectors, centroids)
    all_ = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (cluster == all_.argmin(axis=1)).all() and (distance == all_.min(axis=1)).all()


def test_clusters_match_plain_rounds(spark):
    draw = np.random.default_rng(4)
    values = draw.normal(size=(400, 4)).round(2)
    values[50:90] = values[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)]
    odd = [(900, None, 1), (901, [1.0] * 3, 1), (902, [1.0, None, 0.0, 0.0], 1), (903, [float("nan")] * 4, 1), (904, [float("inf")] * 4, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int").repartition(3)
    assigned, clusters = orchard_clusters.cluster_vectors(table, clusters=9, rounds=3, dimensions=4)
    units = np.floor(values * 256).astype(int)
    centroids = units[sorted(range(400), key=lambda i: digest(f"2:{i}"))[:9]]
    for last in (False, False, False, True):
        distances = ((units[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if not last:
            centroids = np.array([units[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else centroids[k]
                                  for k in range(9)])
    got = {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()}
    assert got == {i: (int(nearest[i]), int(distances[i].min())) for i in range(400)}
    assert {r.cluster: (r.centroid, r.inertia) for r in clusters.collect()} == {
        k: (centroids[k].tolist(), int(distances.min(axis=1)[nearest == k].sum())) for k in range(9)}
