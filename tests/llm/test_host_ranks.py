"""Trust and distrust of hosts against the same ranks computed with matrices."""

import numpy as np

from moodlake.llm.host_trust import spread


def test_ranks_equal_matrix_products(spark):
    # Host 0 is a hub with links to and from every other host; the rest link in a ring.
    n, rounds, damping = 30, 4, 0.85
    weights = np.zeros((n, n), dtype=np.int64)
    for i in range(1, n):
        weights[0, i], weights[i, 0], weights[i, i % (n - 1) + 1] = i, 1, 2
    links = [(f"h{a}", f"h{b}", int(weights[a, b])) for a, b in zip(*np.nonzero(weights))]
    start = np.zeros((2, n))
    start[0, 3], start[1, 5], start[1, 6] = 1, 0.25, 0.75
    seeds = [(f"h{i}", float(start[0, i]), float(start[1, i])) for i in (3, 5, 6)]
    found = {r.host: (r.trust, r.distrust) for r in spread(
        spark.createDataFrame(links, "a string, b string, n long"),
        spark.createDataFrame(seeds, "host string, trust double, distrust double"), rounds, damping).collect()}

    ahead = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    back = (weights / np.maximum(weights.sum(axis=0, keepdims=True), 1)).T
    trust, distrust = start
    for _ in range(rounds):
        trust, distrust = damping * trust @ ahead + 0.15 * start[0], damping * distrust @ back + 0.15 * start[1]
    for i in range(n):
        np.testing.assert_allclose(found.get(f"h{i}", (0, 0)), (trust[i], distrust[i]), atol=1e-12)
