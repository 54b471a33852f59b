"""Turn packet captures into flow tables, byte samples, reports and models on Apache Spark."""

import logging
import sys

from pyspark import cloudpickle

from tapweave.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"

# Pickle the few executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logging.getLogger(__name__).addHandler(logging.NullHandler())
