"""Relational building blocks: dense keys, bounded lookups and merges."""
