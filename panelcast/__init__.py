"""panelcast: count panels, packed series and count forecasts as Spark jobs.

The library turns a raw event feed (police offense reports, or any table with an
id, a time and a series key) into regularly spaced count series, packs them into
training channels, fits and tunes one global count model across all series,
and joins quantile forecasts back to the actuals for scoring.

Layout:

- ``functions``: column expressions (time parsing, week keys, labels, arrays).
- ``sources``: declared schemas, readers and writers for every file boundary.
- ``operators``: reusable DataFrame -> DataFrame building blocks.
- ``plans``: the named jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the ingest and count jobs.
"""

__version__ = "0.1.0"
