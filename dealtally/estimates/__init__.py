"""Approximate distinct counts, quantiles and frequent items using mergeable sketches."""
