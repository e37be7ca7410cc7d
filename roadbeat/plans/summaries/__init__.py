"""Compact summaries of the detail table: sketches, quantiles, heavy hitters and a sample."""
