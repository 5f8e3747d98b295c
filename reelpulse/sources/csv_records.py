"""CSV records of any length from files that are read in blocks.

A quoted field can hold newlines, so where a line of CSV begins is known only
from the text before it: inside or outside a quoted field. Spark's own
``multiLine`` reader therefore gives each file to a single task. Here every
block of a file is read on its own. Each line states where it leaves the reader
for either way of entering it; a running summary of these gives the same for
each block, and one row per block settles how each block is really entered.

The text is shuffled once, by block. Lines of one record that lie in two blocks
meet in a second, small shuffle, which only records of several lines go through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# a line, entered outside quotes, that ends inside a quoted field
_LEFT_OPEN = rf'^(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED}$'


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines with their place, and whether each ends inside quotes (1) or not
    (0) when entered outside (``from_outside``) and inside (``from_inside``)."""
    ends_inside = lambda text: text.rlike(_LEFT_OPEN).cast("int")
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
        ends_inside(F.col("value")).alias("from_outside"), ends_inside(F.concat(F.lit('"'), "value")).alias("from_inside"))


def _followed(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Follow the rows of a group in order. ``before`` and ``after`` each row are
    pairs: inside quotes (1) or not (0), for a group entered outside and inside."""
    so_far = Window.partitionBy(*group).orderBy(order)
    # a row either swaps inside and outside, leaves them as they are, or settles the matter
    swaps = F.sum(F.when(F.expr("from_outside = 1 and from_inside = 0"), 1).otherwise(0)).over(so_far) % 2
    settled = F.when(F.expr("from_outside = from_inside"), (F.col("from_outside") + F.col("swaps")) % 2)
    state = F.array(*[((F.coalesce("settled", F.lit(entry)) + F.col("swaps")) % 2).cast("int") for entry in (0, 1)])
    return (rows.withColumn("swaps", swaps).withColumn("settled", F.last(settled, ignorenulls=True).over(so_far))
            .withColumn("after", state).withColumn("before", F.coalesce(F.lag("after").over(so_far), F.array(F.lit(0), F.lit(1))))
            .drop("swaps", "settled", "from_outside", "from_inside"))


def _with_starts(lines: DataFrame) -> DataFrame:
    """Number the lines of each block. ``starts`` holds the number of the line
    that began the present record, for a block entered outside and inside."""
    so_far = Window.partitionBy("file", "block").orderBy("line")
    began = [F.max(F.when(F.col("before")[entry] == 0, F.col("number"))).over(so_far) for entry in (0, 1)]
    return _followed(lines, ["file", "block"], "line").withColumn("number", F.row_number().over(so_far)).withColumn("starts", F.array(*began))


def _entries(lines: DataFrame) -> DataFrame:
    """How each block is entered: ``inside`` quotes or not, and where the record
    ``carried`` into it began."""
    last = _with_starts(lines.drop("value")).groupBy("file", "block").agg(F.max_by(F.struct("after", "starts"), "line").alias("last"))
    blocks = _followed(last.select("file", "block", "last.starts", F.col("last.after")[0].alias("from_outside"),
                                   F.col("last.after")[1].alias("from_inside")), ["file"], "block")
    inside = F.col("before")[0]
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("file", "block", inside.alias("inside"), F.last(_start("block", F.get("starts", inside)), ignorenulls=True).over(earlier).alias("carried"))


def _start(block: str, number: Column) -> Column:
    return F.when(number.isNotNull(), F.struct(F.col(block).alias("block"), number.alias("number")))


def csv_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The records of CSV files as text: ``file``, ``record``.

    Fields are split at commas; quotes inside quoted fields are doubled. Lines end
    in a newline, with or without a carriage return. The first record of each file
    is its header and is left out, as are empty lines. A quote that is never closed
    takes the rest of its file into one record. Compressed files have one block.
    """
    lines = _lines(spark, paths)
    at = _with_starts(lines).join(_entries(lines), ["file", "block"]).select(
        "file", "block", "number", "value", F.get("before", F.col("inside")).alias("before"), F.get("after", F.col("inside")).alias("after"),
        F.coalesce(_start("block", F.get("starts", F.col("inside"))), "carried").alias("start"),
    ).where("not (start.block = 0 and start.number = 1)")
    one_line = at.where("before = 0 and after = 0").select("file", F.col("value").alias("record"))
    pieces = F.array_sort(F.collect_list(F.struct("block", "number", "value")))
    several = at.where("before = 1 or after = 1").groupBy("file", "start").agg(pieces.alias("pieces")).select(
        "file", F.array_join("pieces.value", "\n").alias("record"))
    return one_line.unionByName(several).withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record != ''")
