"""Text preprocessing for language models: extraction, filtering, deduplication and tokenization.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
