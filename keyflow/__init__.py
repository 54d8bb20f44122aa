"""keyflow: keyed text, access-log and roster jobs as Spark DataFrame operators.

Subpackages:

- ``functions``: Column expressions (tokenising, access-line parsing, strict numbers).
- ``operators``: reusable DataFrame operators (aggregation, joins, ranking, sampling,
  layout, side metrics, user functions).
- ``sources`` / ``sinks``: file, JDBC and catalog input and output.
- ``streaming``: Structured Streaming sources and stateful or per-batch operators.
- ``plans``: the ready-made jobs, each a function ``(spark, base_dir) -> DataFrame``.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of this package travel to the workers by value, so only the driver needs it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
