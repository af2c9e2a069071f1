"""K-core peeling within one block of a bipartite graph's edges."""

from __future__ import annotations

import numpy as np


def core_edge_mask(endpoints: np.ndarray, endpoint_slack: np.ndarray) -> np.ndarray:
    """Return a mask of the edges left after peeling nodes that lose more edges than their slack.

    Both arguments have a row for each side of the graph and a column for each edge. Equal ids on
    the two sides are different nodes. Runtime does not depend on the depth of the removal cascade.
    """
    left, right = (np.unique(side, return_inverse=True)[1] for side in endpoints)
    nodes = np.stack([left, right + left.max() + 1])
    slack = np.empty(nodes.max() + 1, np.int64)
    slack[nodes] = endpoint_slack
    neighbors = nodes[::-1].ravel()[np.argsort(nodes.ravel())]
    offsets = np.append(0, np.cumsum(np.bincount(nodes.ravel()))).tolist()

    to_remove = np.flatnonzero(slack < 0).tolist()
    slack = slack.tolist()
    while to_remove:
        node = to_remove.pop()
        for neighbor in neighbors[offsets[node] : offsets[node + 1]].tolist():
            slack[neighbor] -= 1
            if slack[neighbor] == -1:
                to_remove.append(neighbor)
    return (np.array(slack)[nodes] >= 0).all(axis=0)
