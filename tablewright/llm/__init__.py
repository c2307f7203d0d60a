"""Operators that prepare training text: de-duplication, filtering, encoding, archives.

Code that runs in Python workers is shipped with the job, so a cluster's
executors need only numpy and pyarrow, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
