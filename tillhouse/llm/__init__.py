"""Text preprocessing for LLM training: filtering, deduplication, search and tokenization.

Operators take a DataFrame with `doc_id` and `text`. Unless documented otherwise, they preserve all
rows and other columns, and output columns overwrite input columns of the same name.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
