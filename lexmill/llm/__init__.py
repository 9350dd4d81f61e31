"""Web text preprocessing for language model training.

Nothing else in the library depends on this package. Its operators share these conventions:

- Null text is treated as empty. Unless an operator says otherwise, a *word* is a token delimited
  by ASCII whitespace, and only A-Z are lowercased.
- Every input row produces a result, so duplicate rows produce duplicate results.
- Operators that add columns preserve the input columns, overwriting any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
