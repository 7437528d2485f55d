"""ordermill: a Spark-native engine for type-tagged JSON order intake.

Orders arrive as JSON documents in which every value is wrapped in a one-key
object naming its type (``S`` string, ``N`` number as text, ``M`` record,
``L`` list).  ordermill reads them, normalizes them into six entity tables,
keeps those in a date-partitioned Parquet lake (appends or insert-only
merges), joins them into a thirteen-column order report and upserts the
report into a serving table.  Everything runs as DataFrame / SQL / Structured
Streaming jobs so that Catalyst plans, prunes and shuffles the work.

Layout:
    schemas     fixed document schema and table layouts
    functions   column expressions (tag unwrapping, decimal text, decoding)
    sources     readers for documents, landed files, events and lake tables
    operators   DataFrame -> DataFrame building blocks (normalize, report,
                merge, serving upsert, maintenance)
    plans       end-to-end jobs of (spark, tables_dir) and daily pipelines
    streaming   Structured Streaming variants of the intake
"""

__version__ = "0.1.0"
