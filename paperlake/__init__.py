"""paperlake: a Spark-native pipeline and analytics library for research-paper metadata.

Landed Atom feed pages become bronze paper rows, bronze becomes validated silver rows,
silver is loaded incrementally into a star schema (categories, authors, dates, papers and
a paper-author bridge), and reports and graph analytics run over the batch and the
warehouse. Every step is a DataFrame transformation, so Catalyst plans and distributes it.

Modules:

- ``functions``: column expressions (text cleaning, date parsing, keys).
- ``sources``: table, CSV, Parquet archive and Atom feed readers and writers.
- ``operators``: reusable DataFrame operators (silver, dimensions, graph, sketches, text).
- ``plans``: reports and pipelines composed from operators.
- ``streaming``: incremental, restartable Structured Streaming jobs.
- ``jobs``: one ``(spark, data_dir)`` entry point per named job.
"""

__version__ = "0.1.0"
