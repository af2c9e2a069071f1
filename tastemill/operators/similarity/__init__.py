"""Jaccard similarity between users or movies, and similarity-based predictions."""
