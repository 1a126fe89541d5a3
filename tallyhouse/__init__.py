"""PySpark jobs for text, keyed records and warehouse tables.

Package layers, from lowest to highest:

* ``functions``: column expressions.
* ``operators``: DataFrame transformations.
* ``sources``: text, JSON and CSV files, and in-memory rows.
* ``tables``: typed, partitioned and clustered catalog tables.
* ``streaming``: restart-safe file streams and sinks.
* ``plans``: end-to-end jobs and the named queries built from them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that functions run in Python workers are serialized with their tasks and the
# package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
