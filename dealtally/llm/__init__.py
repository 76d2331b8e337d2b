"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and empty input produces empty output.
- Each text is processed whole, so task memory is proportional to the longest text.
- Each input row produces one output row, including duplicates and rows with a null ``doc_id``.
  Where order matters, null IDs sort last, and texts that share an ID are ordered by their hash.
- Extra columns pass through. A column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors need only the third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
