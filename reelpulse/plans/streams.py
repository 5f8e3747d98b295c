"""Streaming jobs run to completion over the relay files in a folder.

Each function starts its query with an ``availableNow`` trigger, so it
processes every landed file, commits, and stops; the result is then read
back from the query's sink. The same builders run live with a
processing-time trigger (see ``streaming.relay``).
"""

from __future__ import annotations

from threading import Event, Thread

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelpulse.functions.relay import decode_lines
from reelpulse.operators.posts import with_lexicon_score, with_text
from reelpulse.operators.timeline import recent_windows, windows_of_panes
from reelpulse.plans.model import sentiment_model
from reelpulse.plans.posts import lexicon
from reelpulse.session import path_exists, work_dir
from reelpulse.sinks.scored_csv import SCORED_SCHEMA, read_scored_csv, write_scored_csv
from reelpulse.sinks.upsert import latest, totals
from reelpulse.sources import relay as src
from reelpulse.streaming import archive, relay as jobs
from reelpulse.tables import FEED_LINES, FEED_LINES_SCHEMA, FEED_POSTS, table_path

DRAIN = {"availableNow": True}

# columns of the upsert tables
LABELS = "sentiment string, n bigint"
KEYWORDS = "word string, n bigint"
PANES = "pane_start timestamp, n bigint"
TIMELINE = "window_start timestamp, time string, pos bigint, neg bigint, neu bigint"


def table_stream_location(spark: SparkSession, tables: str, name: str) -> tuple[str, str | None]:
    """Folder and file pattern for streaming table ``name``: the table's own
    folder when it is a folder of files, else the single file picked out of
    ``tables`` by name (a file stream watches folders, not files)."""
    path = table_path(tables, name)
    file_name = path.rsplit("/", 1)[-1]
    files = spark.read.parquet(path).inputFiles()
    if files and all(f.rstrip("/").endswith("/" + file_name) for f in files):
        return tables, file_name
    return path, None


def relay_stream(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The relay lines table read as a stream, each micro-batch spread over
    the cluster's cores before parsing (a single file is read by one task)."""
    folder, pattern = table_stream_location(spark, tables, FEED_LINES)
    cores = spark.sparkContext.defaultParallelism
    return src.relay_lines(spark, folder, pattern, max_files_per_trigger, partitions=cores)


def labelled_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The relay's posts with their lexicon label."""
    return with_lexicon_score(jobs.accepted_posts(relay_stream(spark, tables)), lexicon(spark, tables), "full_text")


def timeline_of(spark: SparkSession, table: str) -> DataFrame:
    """The timeline that a stream has counted so far."""
    return totals(spark, table, ["window_start", "time"], TIMELINE)


def volume_of(spark: SparkSession, table: str) -> DataFrame:
    """The sliding volume that a stream has counted so far."""
    return windows_of_panes(totals(spark, table, ["pane_start"], PANES))


def _run(query) -> None:
    """Wait for a draining query to finish."""
    query.awaitTermination()


def land_feed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Land the relay lines in files through a checkpointed stream; returns the landed lines."""
    out = work_dir(spark, "landed-lines")
    _run(jobs.land_lines(relay_stream(spark, tables), f"{out}/lines", f"{out}/checkpoint", DRAIN))
    return spark.read.parquet(f"{out}/lines")


def stream_scored_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Score relay lines as a stream into a durable log; returns the log."""
    out = work_dir(spark, "scored-log")
    model = sentiment_model(spark, tables)
    _run(jobs.scored_log(relay_stream(spark, tables), lexicon(spark, tables), model,
                         f"{out}/log", f"{out}/checkpoint", DRAIN))
    return jobs.read_log(spark, f"{out}/log", jobs.SCORED_LOG).drop("arrived_at", "full_text")


def running_sentiment_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running posts per lexicon label kept in stream state; returns the latest totals."""
    out = work_dir(spark, "label-totals")
    _run(jobs.running_label_counts(labelled_stream(spark, tables), f"{out}/table", f"{out}/checkpoint", DRAIN))
    return latest(spark, f"{out}/table", ["sentiment"], LABELS)


def _keyword_totals(spark: SparkSession, tables: str) -> str:
    """Run the keyword totals stream; returns its upsert table."""
    out = work_dir(spark, "keyword-totals")
    _run(jobs.running_keyword_counts(jobs.accepted_posts(relay_stream(spark, tables)), f"{out}/table", f"{out}/checkpoint", DRAIN))
    return f"{out}/table"


def running_keyword_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running keyword totals kept in stream state; returns the latest totals."""
    return latest(spark, _keyword_totals(spark, tables), ["word"], KEYWORDS)


def running_top_keywords(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The 20 leading words of the running keyword totals."""
    totals = latest(spark, _keyword_totals(spark, tables), ["word"], KEYWORDS)
    return totals.orderBy(F.desc("n"), "word").limit(k)


def stream_sentiment_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Posts per lexicon label in 5-second windows of arrival time, as a stream."""
    out = work_dir(spark, "arrival-timeline")
    _run(jobs.live_timeline(labelled_stream(spark, tables), f"{out}/table", f"{out}/checkpoint", DRAIN))
    return timeline_of(spark, f"{out}/table")


def stream_recent_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """The latest 50 windows of the live timeline's table, oldest first."""
    return recent_windows(stream_sentiment_timeline(spark, tables))


def stream_creation_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Posts of the feed per lexicon label in windows of the time they were made, as a stream."""
    out = work_dir(spark, "creation-timeline")
    folder, pattern = table_stream_location(spark, tables, FEED_POSTS)
    feed = src.feed_posts(spark, folder, pattern, partitions=spark.sparkContext.defaultParallelism)
    scored = with_lexicon_score(with_text(feed), lexicon(spark, tables))
    _run(jobs.live_timeline(scored, f"{out}/table", f"{out}/checkpoint", DRAIN, ts="created_at"))
    return timeline_of(spark, f"{out}/table")


def stream_sliding_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Non-blank lines per sliding 30-second window of arrival time, as a stream."""
    out = work_dir(spark, "sliding-volume")
    _run(jobs.sliding_volume(relay_stream(spark, tables), f"{out}/table", f"{out}/checkpoint", DRAIN))
    return volume_of(spark, f"{out}/table")


def stream_topic_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Tracked-topic posts kept from the post feed as a stream."""
    out = work_dir(spark, "topic-posts")
    folder, pattern = table_stream_location(spark, tables, FEED_POSTS)
    feed = src.feed_posts(spark, folder, pattern, partitions=spark.sparkContext.defaultParallelism)
    _run(jobs.topic_posts(feed, f"{out}/posts", f"{out}/checkpoint", DRAIN))
    return spark.read.parquet(f"{out}/posts")


def archive_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the post feed as it arrives; returns the earliest delivery of every post."""
    out = work_dir(spark, "post-archive")
    folder, pattern = table_stream_location(spark, tables, FEED_POSTS)
    _run(archive.log_deliveries(src.feed_posts(spark, folder, pattern), f"{out}/deliveries", f"{out}/ck/deliveries", DRAIN))
    if path_exists(spark, f"{out}/deliveries"):
        _run(archive.archive_posts(spark, f"{out}/deliveries", f"{out}/posts", f"{out}/ck/posts", DRAIN))
    return archive.archived_posts(spark, f"{out}/posts")


def relay_topic_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Pass the feed's tracked-topic posts on as text lines; returns the lines
    with the id and time that they carry."""
    out = work_dir(spark, "topic-lines")
    folder, pattern = table_stream_location(spark, tables, FEED_POSTS)
    feed = src.feed_posts(spark, folder, pattern, partitions=spark.sparkContext.defaultParallelism)
    _run(jobs.topic_lines(feed, f"{out}/lines", f"{out}/checkpoint", DRAIN))
    return decode_lines(spark.read.text(f"{out}/lines")).select(F.col("id").alias("post_id"), F.col("ts").alias("arrived_at"), "value")


def stream_predict_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Model label of each relay post, scored micro-batch by micro-batch."""
    out = work_dir(spark, "model-labels")
    model = sentiment_model(spark, tables)
    _run(jobs.model_labels(relay_stream(spark, tables), model, f"{out}/labels", f"{out}/checkpoint", DRAIN))
    return spark.read.parquet(f"{out}/labels")


def process_landed(spark: SparkSession, landed: DataFrame, lexicon_table: DataFrame, model: PipelineModel, out: str) -> None:
    """Bring the scored log, label and keyword totals, arrival timeline and
    sliding volume in ``out`` up to date with the stream of landed lines. Each
    goes on where it stopped; totals and timeline follow the log, so that every
    line is scored once."""
    log = f"{out}/log"
    queries = [jobs.sliding_volume(landed, f"{out}/volume", f"{out}/ck/volume", DRAIN)]
    _run(jobs.scored_log(landed, lexicon_table, model, log, f"{out}/ck/log", DRAIN))
    if path_exists(spark, log):
        scored = jobs.follow_log(spark, log, jobs.SCORED_LOG)
        queries += [
            jobs.running_label_counts(scored, f"{out}/labels", f"{out}/ck/labels", DRAIN),
            jobs.running_keyword_counts(scored, f"{out}/keywords", f"{out}/ck/keywords", DRAIN),
            jobs.live_timeline(scored, f"{out}/timeline", f"{out}/ck/timeline", DRAIN),
        ]
    jobs.wait_all(queries)


def run_live(spark: SparkSession, lines: DataFrame, lexicon_table: DataFrame, model: PipelineModel, out: str,
             stop: Event, every: float = 5, last_lines: float = 30) -> bool:
    """The live job from start to stop, over a stream of text lines (``value``).

    Lines are landed all the time and processed every few seconds until
    ``stop`` is set or landing fails. Then lines that have arrived are landed,
    for at most ``last_lines`` seconds where more keep coming, everything landed
    is processed, and the scored posts are saved in ``out/results``. Returns
    whether there were any. Another run with the same ``out`` goes on from there.
    """
    landing = jobs.land_text_lines(lines, f"{out}/landed", f"{out}/ck/landed", {"processingTime": f"{every} seconds"})

    def process() -> None:
        if path_exists(spark, f"{out}/landed"):
            process_landed(spark, jobs.follow_log(spark, f"{out}/landed", FEED_LINES_SCHEMA), lexicon_table, model, out)

    try:
        while landing.isActive and not stop.wait(every):
            process()
        if landing.isActive:
            rest = Thread(target=landing.processAllAvailable, daemon=True)
            rest.start()
            rest.join(last_lines)
    finally:
        landing.stop()
    process()
    saved = save_results(spark, f"{out}/log", f"{out}/results")
    if landing.exception():
        raise landing.exception()
    return saved


def sentiment_stream_app(spark: SparkSession, tables: str) -> DataFrame:
    """The whole live job once over the landed relay lines: land them, process
    them from the landing folder, and report each sink's rows."""
    out = work_dir(spark, "sentiment-app")
    _run(jobs.land_lines(relay_stream(spark, tables), f"{out}/landed", f"{out}/ck/landed", DRAIN))
    landed = src.relay_lines(spark, f"{out}/landed", partitions=spark.sparkContext.defaultParallelism)
    process_landed(spark, landed, lexicon(spark, tables), sentiment_model(spark, tables), out)
    log = f"{out}/log"
    saved = save_results(spark, log, f"{out}/results")
    sinks = {
        "scored_log": jobs.read_log(spark, log, jobs.SCORED_LOG),
        "label_totals": latest(spark, f"{out}/labels", ["sentiment"], LABELS),
        "keyword_totals": latest(spark, f"{out}/keywords", ["word"], KEYWORDS),
        "timeline": timeline_of(spark, f"{out}/timeline"),
        "sliding_volume": volume_of(spark, f"{out}/volume"),
        "saved_results": read_scored_csv(spark, f"{out}/results") if saved else spark.createDataFrame([], SCORED_SCHEMA),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("sink"), "rows")
             for name, df in sinks.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def save_results(spark: SparkSession, log: str, folder: str) -> bool:
    """Save the scored log as CSV with a header, as done when the live job
    stops; writes nothing when the log is empty."""
    return write_scored_csv(jobs.read_log(spark, log, jobs.SCORED_LOG), folder)


def drain_scored_log(spark: SparkSession, source: str, tables: str, log: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """One run of the scored log over the relay files in ``source``: resume
    from ``checkpoint``, process what has landed, commit and stop. Running it
    again after a stop neither loses nor repeats log rows."""
    lines = src.relay_lines(spark, source, None, max_files_per_trigger,
                            partitions=spark.sparkContext.defaultParallelism)
    _run(jobs.scored_log(lines, lexicon(spark, tables), sentiment_model(spark, tables), log, checkpoint, DRAIN))
