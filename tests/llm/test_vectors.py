"""Near-duplicate vectors and connected components against brute force."""

import numpy as np
import pytest

from jobsift.llm import vectors
from jobsift.llm.components import connected_components


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    rng = np.random.default_rng(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)] + [(300, 300)]
    links += [tuple(map(int, p)) for p in rng.integers(1000, 1400, (250, 2))]
    want = smallest_reachable({x for p in links for x in p}, links)
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got.get(i, i) == c for i, c in want.items())


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_links_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vectors, "TILE_ROWS", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 24))
    noise = rng.normal(size=(180, 24)) * rng.choice([0.0, 0.15, 0.25, 0.35], (180, 1))
    points = np.vstack([centres[rng.integers(0, 30, 180)] + noise, rng.normal(size=(60, 24))]) * rng.uniform(0.1, 50, (240, 1))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosine = unit @ unit.T
    links = [(i, j) for i, j in zip(*np.nonzero(cosine >= 0.95)) if i < j]
    assert len(links) > 50
    label = smallest_reachable(range(240), links)
    rows = [(i, [float(x) for x in p], "extra") for i, p in enumerate(points)]
    odd = [(900, None), (901, []), (902, [0.0] * 24), (903, [1.0, None] + [1.0] * 22), (904, [float("nan")] * 24), (905, [float("inf")] * 24), (906, [1.0] * 3)]
    df = spark.createDataFrame(rows + [(*o, None) for o in odd], "vec_id long, embedding array<double>, id string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(df).collect()}
    degree = np.bincount(np.array(links).ravel(), minlength=240)
    assert got == {i: (degree[i], label[i], label[i] == i) for i in range(240)} | {i: (0, i, True) for i, _ in odd}


def test_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.95, (1 - 0.95**2) ** 0.5]), (3, [0.94, (1 - 0.94**2) ** 0.5]), (4, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.component_id for r in vectors.near_duplicates(df, threshold=0.9499999).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4}


def test_empty_table(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
