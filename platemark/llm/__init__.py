"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

A *document* is a row with ``doc_id`` and ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- rows that match on both columns are the same document, and all receive the same result;
- documents are ordered by ``doc_id``, with nulls last and ties broken by a hash of the text;
- other columns pass through, unless overwritten by an output column of the same name;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the dependencies, not this package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
