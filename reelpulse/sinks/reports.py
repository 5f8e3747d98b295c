"""Tab-separated report files: one sorted file per report folder.

Reports are aggregates, so their size follows the number of groups, not the
number of input rows; the aggregation runs across the cluster and only its
result is gathered into the one task that sorts and writes the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def write_tsv(df: DataFrame, folder: str, order: list[tuple[str, bool]], header: list[str] | None = None) -> None:
    """Write ``df`` as one tab-separated text file in ``folder``, sorted by
    ``order`` (column, ascending) pairs, values unquoted, replacing the
    folder's previous contents."""
    line = F.concat_ws("\t", *[_text(c) for c in df.columns]).alias("value")
    body = df.select(F.lit(1).alias("_part"), *[F.col(c).alias(f"_o{i}") for i, (c, _) in enumerate(order)], line)
    if header:
        head = df.sparkSession.createDataFrame([("\t".join(header),)], "value string").select(
            F.lit(0).alias("_part"),
            *[F.lit(None).cast(body.schema[f"_o{i}"].dataType).alias(f"_o{i}") for i in range(len(order))],
            "value",
        )
        body = head.unionByName(body)
    keys = [F.col("_part")] + [
        F.col(f"_o{i}").asc() if ascending else F.col(f"_o{i}").desc() for i, (_, ascending) in enumerate(order)
    ]
    # a report has one line per group, so a single sorting task suffices and
    # saves the sampling pass of a range-partitioned sort
    body.repartition(1).sortWithinPartitions(*keys).select("value").write.mode("overwrite").text(folder)


def read_lines(spark: SparkSession, folder: str, report: str) -> DataFrame:
    """Lines of a single-file report with their 1-based line numbers."""
    raw = spark.read.text(folder).withColumn("_id", F.monotonically_increasing_id())
    return raw.select(
        F.lit(report).alias("report"),
        F.row_number().over(Window.orderBy("_id")).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )
