"""Reports on the load history: baselines, data quality, totals, distributions and load shapes."""
