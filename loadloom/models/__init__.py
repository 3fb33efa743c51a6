"""Per-series model training and inference. Spark partitions the rows, and each task does bounded NumPy work."""
