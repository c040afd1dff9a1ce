"""roadwatch: vehicle-telemetry analytics on Spark.

From a table or a stream of decoded sensor readings the library picks out newly
seen vehicles, keeps running and windowed counts of them per route and vehicle
type, reports vehicles inside points-of-interest fences with their distance,
and publishes the results as keyed tables whose rows can expire.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and the same function serves batch backfills.
The ``streaming`` package wires the same semantics into Structured Streaming.
"""

from roadwatch import schema

__all__ = ["schema"]
