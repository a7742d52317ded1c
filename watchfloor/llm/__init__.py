"""Text corpus preparation for language model training: archives, extraction, filtering, deduplication and packing.

Nothing else in the library imports this package. See ``README.md`` in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so they ship with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
