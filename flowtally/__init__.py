"""flowtally: clickstream and text analytics on Spark DataFrames and Structured Streaming.

The library turns Kafka-shaped topic tables (key, value, topic, partition, offset,
timestamp, timestampType), folders of text lines and a JDBC dimension table into the
results of a shop's streaming jobs: word counts, buys per second or per category,
per-user counts, exact and approximate unique visitors, page views per region and
enrichment from the dimension.  Every operator is a plain ``DataFrame -> DataFrame``
function that works on a batch table; the jobs in :mod:`flowtally.streaming.jobs`
run the same operators on streams with checkpoints.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value when they run in Python workers.

    Pandas functions of the operators then reach the executors inside each task, so
    the package need not be installed there.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
