"""DataFrame-to-DataFrame transformations.

The operators share a few schemas:

* ratings: ``user_id, movie_id, rating``, one row per pair (see ``ratings.clean_ratings``)
* baskets: ``user_id, movies``, one row per user, with distinct movie ids in ascending order
* itemsets: ``itemset, support``, with each itemset's ids in ascending order
* neighbours: ``user_id, rank, other_id, jaccard``
* factors: ``user_id`` or ``movie_id``, and ``factors``, an array of doubles

A basket is bounded by the catalogue size, so it fits in one row. A movie's raters, a bucket or a
group of duplicate baskets grows with the data, so these are never collected in one place.
"""
