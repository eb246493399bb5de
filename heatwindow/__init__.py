"""heatwindow: windowed maxima over landed sensor telemetry, on Spark.

Readings arrive as messages on a queue address or as records on a topic. The
library decodes them strictly, sets aside what it cannot use, and computes the
maximum temperature per time window, globally or per key, either once per
closed window or as a running update after every record, as batch jobs over
stored logs or as Structured Streaming jobs that resume from checkpoints.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Two pieces run Python on the executors: the per-record state function and
# the per-partition senders. Shipping the package's functions by value lets
# the executors run them without the package installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
