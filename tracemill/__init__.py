"""tracemill: event-log analytics and process mining as Spark jobs.

Python functions of this package that run inside tasks (grouped-map and
map-in-pandas steps) are pickled by value, so executors need no installed copy
of the package: the session that calls a job is enough.
"""

import sys


def _pickle_by_value() -> None:
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
