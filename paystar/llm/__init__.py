"""Operators that turn raw pages, documents and embeddings into training data for language models.

Every operator takes DataFrames, reads only the specified columns, and returns a DataFrame.
Intermediate tables are written to ``spark.checkpoint.dir``, so results do not depend on
executor-local state. :mod:`paystar.llm.queries` applies each operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
