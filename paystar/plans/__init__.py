"""Self-contained jobs that take a SparkSession and an input directory and return a DataFrame.

Jobs that write output accept an optional ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains plain SQL equivalents of most jobs.
"""
