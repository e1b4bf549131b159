"""headway: transit-feed archive analytics on Spark.

The library reads an archive of public-transit feeds (raw fetch envelopes, parsed
schedule and realtime records, object listings) and computes archive coverage,
parse outcomes, schedule versions, service calendars, map-matched vehicle
observations and punctuality metrics as Spark DataFrame jobs.

Subpackages:

* ``sources``    - table readers and writers (Parquet, JSON-lines archive, CSV sinks)
* ``functions``  - reusable Column expressions (encoding, text, time, geometry)
* ``operators``  - reusable relational operators (gap finding, distance join, checks)
* ``plans``      - the jobs themselves, one function per query, taking ``(spark, root)``
* ``streaming``  - incremental Structured Streaming forms of the parse and dedup jobs
"""

import sys

from pyspark import cloudpickle

# Python functions of this package that run on executors (pandas UDFs, stateful
# stream functions) travel with their code, so Python workers need numpy and
# pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
