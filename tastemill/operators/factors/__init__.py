"""Matrix factorisation: training, scoring and search in factor space."""
