"""Domain-independent DataFrame operators: joins, ranking, graph algorithms and models."""
