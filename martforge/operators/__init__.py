"""Reusable DataFrame operators: keys, first rows, lookups, prefix sums."""
