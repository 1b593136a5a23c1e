"""Operations reporting on case, resolution and review-queue exports, built on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers that run inside tasks are serialized with them, and
# the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
