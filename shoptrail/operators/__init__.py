"""Domain-agnostic DataFrame operators for ranking, sampling, skew handling, ordering and graphs."""
