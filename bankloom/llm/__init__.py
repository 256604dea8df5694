"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing.

Operators take and return DataFrames; `jobs` applies them to a directory of tables. Unless documented
otherwise, an operator preserves all input rows and columns, overwrites any existing column with the
same name as one it adds, and treats null text as an empty string. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
