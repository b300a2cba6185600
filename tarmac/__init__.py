"""tarmac: Spark-native preparation of on-time flight records for delay models.

The package turns raw monthly on-time lines (every field as text) into typed,
cleaned legs, adds holiday, airport-congestion and daily sequence features, and
encodes the result into an all-integer model table. Around that core it offers
data-quality audits, revision merging, streaming ingestion and reports.

Layout:

* ``tarmac.functions`` -- ``Column -> Column`` helpers (lenient typing, lookups,
  clock arithmetic). All are native Spark expressions; no Python UDFs.
* ``tarmac.sources`` -- table readers, the fixed source schema, sinks and stage
  saving.
* ``tarmac.operators`` -- generic ``DataFrame -> DataFrame`` operators (group
  counts, sequence windows, dictionary encoding, distributed numbering, ...).
* ``tarmac.plans`` -- the flight jobs composed from operators, each exposed as a
  function of ``(spark, data_dir)``.
* ``tarmac.streaming`` -- Structured Streaming versions of ingestion and merging.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
