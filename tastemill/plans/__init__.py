"""End-to-end jobs that read input paths, chain operators and persist the results."""
