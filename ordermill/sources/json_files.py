"""Reading order documents from JSON files in object storage.

Files are read with the fixed document schema (no inference pass).  A
pretty-printed document spans lines, so multi-line parsing is the default; a
file of one compact document per line is read with ``multi_line=False``
(multi-line parsing of such a file silently yields only its first document).
Malformed input fails the read (FAILFAST) so that rows of nulls never reach
the lake.  A daily folder that does not exist is an empty batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.schemas import DOCUMENT_SCHEMA
from ordermill.session import path_exists


def scan_json_documents(spark: SparkSession, paths: list[str] | str, schema: T.StructType | None = DOCUMENT_SCHEMA,
                        multi_line: bool = True) -> DataFrame:
    """Documents of the named JSON files, with ``file_key`` (the file's path) added.

    `schema=None` infers the schema, which costs an extra pass and is only
    meant for exploring unfamiliar input.
    """
    reader = spark.read.option("multiLine", multi_line).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(paths)
    return df.withColumn("file_key", F.col("_metadata.file_path"))


def parse_daily_folder(spark: SparkSession, root: str, run_date: str, parsed: str, multi_line: bool = True) -> DataFrame:
    """As `scan_daily_folder`, but each file is parsed once, into Parquet in the new folder `parsed`.

    A daily run reads its batch once for every table; this way it doesn't parse the JSON each time, and a malformed
    file ends the run before anything is written to the lake.
    """
    batch = scan_daily_folder(spark, root, run_date, multi_line)
    batch.write.parquet(parsed)
    return spark.read.schema(batch.schema).parquet(parsed)


def scan_daily_folder(spark: SparkSession, root: str, run_date: str, multi_line: bool = True) -> DataFrame:
    """All documents in ``<root>/<run_date>``, with ``folder_date``; empty when the folder is missing."""
    folder = f"{root.rstrip('/')}/{run_date}"
    if not path_exists(spark, folder):
        empty = spark.createDataFrame([], DOCUMENT_SCHEMA)
        return empty.withColumn("file_key", F.lit(None).cast("string")) \
            .withColumn("folder_date", F.lit(run_date))
    return scan_json_documents(spark, folder, multi_line=multi_line) \
        .withColumn("folder_date", F.lit(run_date))
