"""Relational building blocks, each a composition of built-in DataFrame
operations: latest rows per key, enrichment, recoding, salting around hot
keys, bounded-memory sketches, hierarchy resolution and log signals."""
