"""CSV log of scored posts, with a header, read back exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.session import folder_names

SCORED_COLUMNS = ["text", "sentiment_tb", "sentiment_ml", "polarity", "timestamp"]
SCORED_SCHEMA = "text string, sentiment_tb string, sentiment_ml string, polarity double, timestamp string"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_scored_csv(scored: DataFrame, folder: str) -> bool:
    """Write the scored rows as CSV with a header into ``folder``, replacing
    earlier output. Without rows it returns False and leaves no file."""
    out = scored.select(*SCORED_COLUMNS)
    if scored.isEmpty():
        if folder_names(scored.sparkSession, folder):
            # a partitioned write of no rows only clears the folder
            out.limit(0).write.mode("overwrite").partitionBy("sentiment_tb").csv(folder)
        return False
    out.write.mode("overwrite").options(**_OPTIONS).csv(folder)
    return True


def read_scored_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log back: a quoted empty field is ``''``, an unquoted one NULL."""
    return (
        spark.read.options(**_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", "\u0000\u0001")
        .schema(SCORED_SCHEMA)
        .csv(folder)
    )
