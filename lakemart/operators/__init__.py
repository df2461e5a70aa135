"""Reusable DataFrame operators: keep-first dedup, dense ids, key lookups,
exact means, top-k ranking, graph traversal and version history."""
