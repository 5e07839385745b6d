"""The linear algebra that runs inside tasks, on one Arrow batch at a time.

These modules import nothing else from the library and are sent along with the tasks, so executors
need only NumPy and PyArrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
