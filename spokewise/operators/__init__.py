"""Reusable operators: histograms, summary statistics, quantiles, clustering and table merges."""
