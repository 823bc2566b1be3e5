"""Reusable DataFrame operators: latest row per key, replacement, ranks, paging, checks."""
