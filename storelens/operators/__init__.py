"""Reusable relational building blocks and the multi-level kit explosion."""
