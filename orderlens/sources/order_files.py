"""Read delivered order files: ';'-separated text with a header row.

Fields holding ';', '"' or a line break are wrapped in '"' with inner quotes
doubled, which is exactly how the contact field arrives. The reader declares
the schema, so nothing is inferred, and reads a quoted field whole even
when it holds the separator or spans lines. A file is therefore read by one task,
which suits delivered files of some hundred lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def read_order_files(spark: SparkSession, folder: str, with_file_name: bool = False) -> DataFrame:
    """Every data line of every order file in ``folder`` (sub-folders included).

    An empty field reads as NULL; a quoted field reads without its quotes and
    with '""' turned into '"'. With ``with_file_name`` the name of the file
    each line came from is added as ``source_file``.
    """
    reader = spark.read.schema(schemas.ORDER_FILE).options(**CSV_OPTIONS).option("recursiveFileLookup", "true")
    df = reader.csv(folder)
    if with_file_name:
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    return df
