"""tillwise: retail sales analytics and tabular classification on Apache Spark.

The package is organised by role:

* ``sources``   - typed readers, validated ingest with quarantine, CSV I/O, model store
* ``functions`` - column expressions (date parsing, money, tokens, seeded hashes)
* ``operators`` - DataFrame -> DataFrame building blocks (summaries, histograms, churn, ...)
* ``models``    - Spark ML estimators and the distributed trainers Spark ML lacks
* ``plans``     - the jobs: each reads the tables of a folder and returns a DataFrame
* ``streaming`` - Structured Streaming jobs over the invoice line feed
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let Spark's Python workers run this package's functions without it being installed there.

    Functions handed to ``mapInPandas`` and pandas UDFs are pickled by value
    (with the helpers they use) instead of by module reference.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
