"""fleetlens: database-fleet telemetry analytics on Spark.

Exported monitoring snapshots and logs from many database servers are turned
into counter rates, rollups, threshold alerts, file I/O metrics, session and
blocking reports, index-maintenance and compression advice, warehouse
reports and security summaries, as DataFrame operators with Structured
Streaming versions of the periodic ones.

Layout:

* ``fleetlens.sources``   -- typed scans of exported tables and the sinks that
  store histories, state and copies.
* ``fleetlens.functions`` -- shared column expressions (name matching,
  guarded integer division, XML escaping, time arithmetic).
* ``fleetlens.operators`` -- ``DataFrame -> DataFrame`` operators.
* ``fleetlens.plans``     -- one job per report: loads the tables it needs from
  a folder, runs the operators, and (for stored reports) writes results.
* ``fleetlens.streaming`` -- incremental versions of the periodic collectors.
"""

__version__ = "0.1.0"
