"""souk: marketplace analytics as composable PySpark DataFrame functions.

Layers, from raw extracts to reports:

* ``souk.sources``    raw table readers (Parquet, CSV, JDBC), record flattening,
                      a versioned table warehouse and JSON / CSV exports.
* ``souk.operators``  staging casts, the star schema, Type 2 seller history,
                      the analytical marts, data-quality suites, anomaly checks
                      and the report datasets.
* ``souk.plans``      the model graph wiring the operators together, the gated
                      nightly refresh and one job per published dataset.
* ``souk.streaming``  continuously maintained counts over arriving rows.
* ``souk.functions``  shared column expressions (whole days, exact half-up
                      rounding, zip padding, timestamp parsing, labels).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
