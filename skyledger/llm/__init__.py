"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Unless
documented otherwise, they follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Text is never truncated.
- Each input row is a separate document, even if its ``doc_id`` is null or duplicated.
- Empty input produces an empty result with the usual schema.
- ``with_*`` operators preserve the input columns, overwriting any that share a name with an output column.
  Other operators ignore columns that they do not need.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
