"""Text corpus preparation for language model training: filtering, deduplication and tokenization.

Operators take and return DataFrames. A *document* is a row with an integer ``doc_id`` and a string
``text``. :mod:`tillbook.llm.queries` applies each operator to the tables in a directory. The rest
of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
