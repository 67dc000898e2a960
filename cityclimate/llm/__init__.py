"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
