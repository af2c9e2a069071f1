"""Frequent movie itemsets and association rules."""
