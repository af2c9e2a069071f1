"""Brute-force reference implementations for verifying results on small datasets.

Baskets are ``{user: set of movies}`` and ratings are ``{(user, movie): rating}``.
"""

from collections import Counter, defaultdict
from copy import copy
from fractions import Fraction
from itertools import combinations

import numpy as np

from tastemill.functions.minhash import DEFAULT_BANDING


def build_baskets(pairs):
    baskets = defaultdict(set)
    for user, movie in pairs:
        baskets[user].add(movie)
    return dict(baskets)


def mine_itemsets(baskets, min_support, max_size=None):
    """Return frequent itemsets as ``{sorted movie IDs: support}``."""
    users_by_movie = build_baskets(
        (movie, user) for user, movies in baskets.items() for movie in movies
    )
    supports, level = {}, {(): set(baskets)}
    while level and len(next(iter(level))) != max_size:
        level = {
            (*itemset, movie): users & users_by_movie[movie]
            for itemset, users in level.items()
            for movie, n in Counter(
                movie for user in users for movie in baskets[user]
            ).items()
            if n >= min_support and (not itemset or movie > itemset[-1])
        }
        supports.update({itemset: len(users) for itemset, users in level.items()})
    return supports


def mine_rules(supports, min_confidence=0.5):
    """Return association rules as ``{(antecedent, consequent): confidence}``."""
    confidences = {
        (antecedent, consequent): support / supports[antecedent]
        for itemset, support in supports.items()
        for consequent in itemset
        if (antecedent := tuple(movie for movie in itemset if movie != consequent))
    }
    return {
        rule: value for rule, value in confidences.items() if value > min_confidence
    }


def jaccard(movies, other_movies):
    return Fraction(len(movies & other_movies), len(movies | other_movies))


def signature(movies, family):
    return [
        min((a * movie + b) % family.modulus for movie in movies) + family.offset
        for a, b in family.coefficients
    ]


def buckets(movies, banding):
    hashes = signature(movies, banding.family)
    return {
        (i, *hashes[i : i + banding.width])
        for i in range(0, len(hashes), banding.width)
    }


def neighbors(baskets, k=3, banding=DEFAULT_BANDING, queries=None):
    """Return ``{(user, rank): (neighbor, jaccard)}``. Without banding, any shared movie matches."""
    queries = baskets if queries is None else queries
    keys = {
        u: buckets(m, banding) if banding else m for u, m in (baskets | queries).items()
    }
    result = {}
    for user, movies in queries.items():
        candidates = [
            other for other in baskets if other != user and keys[user] & keys[other]
        ]
        ranked = sorted(
            ((jaccard(movies, baskets[other]), other) for other in candidates),
            reverse=True,
        )
        for rank, (similarity, other) in enumerate(ranked[:k], start=1):
            result[user, rank] = (other, float(similarity))
    return result


def neighbor_predictions(ratings):
    baskets = build_baskets(ratings)
    neighbor_ratings = defaultdict(list)
    for (user, _), (neighbor, _) in neighbors(baskets).items():
        for movie in baskets[neighbor] - baskets[user]:
            neighbor_ratings[user, movie].append(ratings[neighbor, movie])
    return {
        pair: sum(values) / len(values)
        for pair, values in neighbor_ratings.items()
        if sum(values) != 0
    }


def find_similar_pairs(baskets, threshold):
    return {
        (user, other): (len(baskets[user] & baskets[other]), float(similarity))
        for user, other in combinations(sorted(baskets), 2)
        if (similarity := jaccard(baskets[user], baskets[other])) >= threshold
    }


def components(edges):
    """Return the connected components as sets of nodes."""
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return {frozenset(group) for group in groups}


def top_k_per_group(scores, k):
    """Return ``{(group, rank): id}`` from ``{(group, id): score}``, breaking ties by lowest ID."""
    items_by_group = defaultdict(list)
    for (group, item_id), score in scores.items():
        items_by_group[group].append((-round(score, 9), item_id))
    return {
        (group, rank): item_id
        for group, items in items_by_group.items()
        for rank, (_, item_id) in enumerate(sorted(items)[:k], start=1)
    }


def init_user_factors(user, rank):
    x = user % 1009
    values = (
        31 * (k + 1) * x * x + (17 + 101 * k) * x + 42 + 7 * k for k in range(rank)
    )
    return [(value % 1009 + 0.5) / 1009 for value in values]


def solve_ridge(fixed_factors, targets, reg=0.01):
    """Solve a ridge regression, returning one row of factors per column of ``targets``."""
    penalty = reg * len(fixed_factors) * np.eye(fixed_factors.shape[1])
    return np.linalg.solve(
        fixed_factors.T @ fixed_factors + penalty, fixed_factors.T @ targets
    ).T


def compute_spectrum(matrix, n_factors=10):
    """Return ``(rank, singular value, cumulative explained ratio, residual RMSE)`` tuples."""
    singular_values = np.linalg.svd(matrix, compute_uv=False)
    residual_sse = [
        (singular_values[rank:] ** 2).sum() for rank in range(len(singular_values) + 1)
    ]
    return [
        (
            rank,
            value,
            1 - residual_sse[rank] / residual_sse[0],
            (residual_sse[rank] / matrix.size) ** 0.5,
        )
        for rank, value in enumerate(singular_values[:n_factors], start=1)
    ]


class DenseAlsModel:
    """Alternating least squares on the dense rating matrix."""

    def __init__(self, ratings, rank=5, reg=0.01, iterations=5, init=None):
        self.users = sorted({user for user, _ in ratings})
        self.movies = sorted({movie for _, movie in ratings})
        self.r = self.matrix(ratings)
        self.p = np.array(
            [
                (init or {}).get(user, init_user_factors(user, rank))
                for user in self.users
            ]
        )
        self.log = []
        for _ in range(iterations):
            self.q = solve_ridge(self.p, self.r, reg)
            self.p = solve_ridge(self.q, self.r.T, reg)
            self.scores = self.p @ self.q.T
            squared_errors = (self.r - self.scores) ** 2
            penalty = (
                len(self.movies) * (self.p**2).sum()
                + len(self.users) * (self.q**2).sum()
            )
            self.log.append(
                (squared_errors.mean() ** 0.5, squared_errors.sum() + reg * penalty)
            )

    def matrix(self, values):
        return np.array(
            [[values.get((u, m), 0.0) for m in self.movies] for u in self.users]
        )

    def components(self):
        """Return the user and movie factors as ``{(side, id, k): value}``."""
        return to_long_format("user", self.users, self.p) | to_long_format(
            "movie", self.movies, self.q
        )

    def predictions(self):
        indices = zip(*np.nonzero((self.r == 0) & (self.scores != 0)))
        return {
            (self.users[u], self.movies[m]): float(self.scores[u, m])
            for u, m in indices
        }

    def folded_in(self, ratings):
        """Return a copy with user factors fitted to ``ratings`` and movie factors unchanged."""
        model = copy(self)
        model.users = sorted({user for user, _ in ratings})
        model.r = model.matrix(ratings)
        model.p = solve_ridge(self.q, model.r.T)
        model.scores = model.p @ self.q.T
        return model


def to_long_format(side, ids, factors):
    return {
        (side, id_, k): x for id_, row in zip(ids, factors) for k, x in enumerate(row)
    }
