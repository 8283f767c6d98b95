"""Reusable DataFrame operators: rankings, aggregates, sketches, set and join shapes."""
