"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names. Columns added by an operator
  overwrite input columns of the same name.
- IDs may be null or duplicated; each operator documents how it handles them.
"""

from pyspark import cloudpickle

import tallyhouse

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(tallyhouse)
