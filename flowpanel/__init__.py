"""flowpanel: corridor-year panel analytics for bilateral flows on Spark.

The package turns bilateral matrices (money sent and migrants living abroad),
development indicators and a quarterly survey of transfer prices into one row
per corridor (sending area, receiving country) and year, then profiles that
panel, reports on volumes, prices and access channels, and fits corridor
fixed-effects regressions.

Layout:

- ``sources``: readers of the raw tables and file formats, and table sinks.
- ``functions``: column expressions (parsing, flags, ratios, logs).
- ``operators``: generic DataFrame operators (reshaping, aggregation, joins,
  ranking, profiling, panel statistics, fixed-effects regression).
- ``plans``: the study's own jobs, composed from the operators.
- ``streaming``: the annual cost rollup maintained from a stream of quotes.
- ``jobs``: one function per job taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
