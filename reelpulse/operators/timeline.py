"""Windowed timelines and the running figures drawn from them.

Windows are Spark's event-time windows, aligned on the Unix epoch in UTC.
Only non-empty windows produce rows. Running totals are computed in two
levels: a window per day runs in parallel across days, and the small table
of day totals adds the earlier days, so no single task sees a long history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reelpulse.functions.text import hhmmss
from reelpulse.operators.posts import label_columns

LABELS = ["pos", "neg", "neu"]


def sentiment_timeline(scored: DataFrame, ts: str, size: str = "5 seconds",
                       label: str = "sentiment_tb") -> DataFrame:
    """Posts per lexicon label in tumbling windows of ``ts``."""
    return (
        scored.groupBy(F.window(ts, size).alias("w"))
        .agg(*label_columns(label))
        .select(
            F.col("w.start").alias("window_start"),
            hhmmss(F.col("w.start")).alias("time"),
            *LABELS,
        )
    )


def recent_windows(timeline: DataFrame, n: int = 50, ts: str = "window_start") -> DataFrame:
    """The latest ``n`` rows, oldest first."""
    return timeline.orderBy(F.desc(ts)).limit(n).orderBy(ts)


def cumulative_counts(timeline: DataFrame, ts: str = "window_start", measures: list[str] | None = None,
                      prefix: str = "cum_") -> DataFrame:
    """Running totals of ``measures`` in ``ts`` order."""
    measures = measures or LABELS
    day = F.date_trunc("day", F.col(ts))
    within = Window.partitionBy("_day").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = timeline.withColumn("_day", day)
    for m in measures:
        staged = staged.withColumn(f"_in_{m}", F.sum(m).over(within))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = staged.groupBy("_day").agg(*[F.sum(m).alias(f"_d_{m}") for m in measures])
    for m in measures:
        days = days.withColumn(f"_before_{m}", F.coalesce(F.sum(f"_d_{m}").over(earlier), F.lit(0)))
    days = days.select("_day", *[f"_before_{m}" for m in measures])
    joined = staged.join(days, "_day")
    out = joined
    for m in measures:
        out = out.withColumn(f"{prefix}{m}", (F.col(f"_in_{m}") + F.col(f"_before_{m}")).cast("bigint"))
    return out.select(*timeline.columns, *[f"{prefix}{m}" for m in measures])


def cumulative_share(cumulative: DataFrame, ts: str = "window_start") -> DataFrame:
    """Each running total as a percentage of the three."""
    total = sum((F.col(f"cum_{m}") for m in LABELS), F.lit(0))
    return cumulative.select(
        ts, *[(F.lit(100.0) * F.col(f"cum_{m}") / total).alias(f"pct_{m}") for m in LABELS]
    )


def timeline_means(timeline: DataFrame) -> DataFrame:
    return timeline.agg(*[F.avg(m).alias(f"avg_{m}") for m in LABELS])


def pane_counts(rows: DataFrame, ts: str, seconds: int = 10) -> DataFrame:
    """Rows per pane, a short window without overlap."""
    return rows.groupBy(F.window(ts, f"{seconds} seconds").start.alias("pane_start")).agg(F.count(F.lit(1)).alias("n"))


def windows_of_panes(panes: DataFrame, size: int = 30, slide: int = 10) -> DataFrame:
    """Sliding windows of ``size`` seconds, added up from panes of ``slide`` seconds."""
    if size % slide:
        raise ValueError("a window must be made of whole panes")
    start = F.explode(F.array(*[F.col("pane_start") - F.expr(f"interval {before} seconds") for before in range(0, size, slide)]))
    windows = panes.select(start.alias("window_start"), "n").groupBy("window_start").agg(F.sum("n").alias("n"))
    return windows.select("window_start", (F.col("window_start") + F.expr(f"interval {size} seconds")).alias("window_end"), "n")


def sliding_counts(rows: DataFrame, ts: str, size: int = 30, slide: int = 10) -> DataFrame:
    """Rows per sliding window of ``size`` seconds. A row is counted once, in
    its pane; each window adds up the panes that it holds."""
    return windows_of_panes(pane_counts(rows, ts, slide), size, slide)
