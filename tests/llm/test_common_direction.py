"""Near-duplicate vectors that all share a direction, as those of many embedding models do. The vectors are made up."""

import numpy as np
import pytest

from crease.llm.embeddings import linked_vectors


@pytest.mark.parametrize("shared", [0.0, 0.7])
def test_links_are_found_among_vectors_with_a_common_direction(spark, shared):
    draw = np.random.default_rng(5)
    own = draw.normal(size=(1500, 48)) / np.sqrt(48)
    own[750:] = own[:750] + draw.normal(size=(750, 48)) * 0.055 / np.sqrt(1 - shared + 1e-9)
    rows = np.sqrt(1 - shared) * own
    rows[:, 0] += np.sqrt(shared)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    vectors = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in linked_vectors(vectors).collect()}
    assert links.sum() > 100 and sum(n for n, _ in found.values()) >= 0.9 * links.sum()
    assert all(found[k][0] <= links[k] for k in found)
    assert all(found[found[k][1]][1] == found[k][1] <= k for k in found)
