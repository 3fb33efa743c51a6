"""Jobs and reports. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write output also take an `output_dir`, which defaults to scratch space.
"""
