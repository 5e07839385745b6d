"""Text preprocessing for language-model training, from web archives to packed token sequences.

Each module defines one DataFrame operator, and ``kernels`` contains the code they run inside tasks.
That code is pickled by value with the tasks, so executors do not need this package installed.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Both may contain duplicates or
nulls. A *word* is a sequence of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
