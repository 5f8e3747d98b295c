"""Streams over relay files that land in several parts, with restarts."""

from __future__ import annotations

import datetime as dt
import threading
import time

import pytest
from pyspark.sql import functions as F

from reelpulse.functions.text import is_filled
from reelpulse.operators import timeline as tl
from reelpulse.operators.posts import keyword_counts, with_lexicon_score
from reelpulse.plans.model import sentiment_model
from reelpulse.plans.posts import lexicon
from reelpulse.plans.streams import KEYWORDS, LABELS, run_live, timeline_of, volume_of
from reelpulse.sinks.upsert import batch_writer, latest, summed, totals
from reelpulse.sources import relay as src
from reelpulse.streaming import relay as jobs
from reelpulse.tables import FEED_LINES_SCHEMA, load_table
from tests.compare import rows_of

DRAIN = {"availableNow": True}


def land_in_parts(spark, tables, folder, parts):
    """Append the relay lines to ``folder`` in ``parts`` pieces, yielding after each."""
    lines = load_table(spark, tables, "feed_lines")
    lo, hi = lines.agg(F.min("line_id"), F.max("line_id")).first()
    piece = F.floor((F.col("line_id") - lo) * parts / (hi - lo + 1))
    for i in range(parts):
        lines.where(piece == i).repartition(2).write.mode("append").parquet(folder)
        yield i


def test_scored_log_resumes_without_loss_or_repeats(spark, sf0001, tmp_path):
    source, log, ck = str(tmp_path / "src"), str(tmp_path / "log"), str(tmp_path / "ck")
    lex, model = lexicon(spark, sf0001), sentiment_model(spark, sf0001)
    for _ in land_in_parts(spark, sf0001, source, 3):
        stream = src.relay_lines(spark, source, max_files_per_trigger=1)
        jobs.scored_log(stream, lex, model, log, ck, DRAIN).awaitTermination()
    got = spark.read.parquet(log)
    assert got.count() == got.select("line_id").distinct().count()
    batch = jobs.score_lines(load_table(spark, sf0001, "feed_lines"), lex, model).drop("arrived_at")
    assert rows_of(got.select(*batch.columns)) == rows_of(batch)


def test_running_totals_and_timelines_match_batch(spark, sf0001, tmp_path):
    """Files land out of time order: the latest lines first."""
    source = str(tmp_path / "src")
    lex = lexicon(spark, sf0001)
    lines = load_table(spark, sf0001, "feed_lines")
    lo, hi = lines.agg(F.min("line_id"), F.max("line_id")).first()
    for i in (2, 0, 1):
        lines.where(F.floor((F.col("line_id") - lo) * 3 / (hi - lo + 1)) == i).write.mode("append").parquet(source)
        stream = src.relay_lines(spark, source, max_files_per_trigger=1)
        posts = jobs.accepted_posts(stream)
        scored = with_lexicon_score(posts, lex, "full_text")
        jobs.running_keyword_counts(posts, str(tmp_path / "kw"), str(tmp_path / "ck_kw"), DRAIN).awaitTermination()
        jobs.live_timeline(scored, str(tmp_path / "tl"), str(tmp_path / "ck_tl"), DRAIN).awaitTermination()
        jobs.sliding_volume(stream, str(tmp_path / "vol"), str(tmp_path / "ck_vol"), DRAIN).awaitTermination()
        jobs.running_label_counts(scored, str(tmp_path / "lb"), str(tmp_path / "ck_lb"), DRAIN).awaitTermination()
    posts = jobs.accepted_posts(lines)

    assert rows_of(latest(spark, str(tmp_path / "kw"), ["word"], KEYWORDS)) == rows_of(keyword_counts(posts, "full_text"))
    scored = with_lexicon_score(posts, lex, "full_text")
    assert rows_of(timeline_of(spark, str(tmp_path / "tl"))) == rows_of(
        tl.sentiment_timeline(scored, "arrived_at"))
    assert rows_of(volume_of(spark, str(tmp_path / "vol"))) == rows_of(
        tl.sliding_counts(lines.where(is_filled("value")), "arrived_at"))
    labels = latest(spark, str(tmp_path / "lb"), ["sentiment"], LABELS)
    assert sum(r.n for r in labels.collect()) == posts.count()


def test_text_lines_get_numbers_that_restarts_keep(spark, tmp_path):
    source, landed, ck = tmp_path / "text", str(tmp_path / "landed"), str(tmp_path / "ck")
    source.mkdir()
    seen: dict[int, str] = {}
    for i in range(3):
        (source / f"{i}.txt").write_text(f"same\n\nline {i}\n", encoding="utf-8")  # made up for the test
        jobs.land_text_lines(src.text_lines(spark, str(source)), landed, ck, DRAIN).awaitTermination()
        rows = {r.line_id: r.value for r in jobs.read_log(spark, landed, FEED_LINES_SCHEMA).collect()}
        assert sorted(rows.values()) == sorted(["same", "", "line 0", "same", "", "line 1", "same", "", "line 2"][:3 * (i + 1)])
        assert seen.items() <= rows.items() and min(rows.keys() - seen.keys()) > max(seen, default=-1)
        seen = rows


def test_a_batch_published_before_a_crash_is_not_repeated(spark, sf0001, tmp_path):
    source, log = str(tmp_path / "src"), str(tmp_path / "log")
    load_table(spark, sf0001, "feed_lines").limit(50).write.parquet(source)
    for checkpoint in ("lost", "new"):  # without the first checkpoint the batch comes again
        jobs.publish(src.relay_lines(spark, source), lambda b, _: b, log, str(tmp_path / checkpoint), DRAIN).awaitTermination()
    assert spark.read.parquet(log).count() == 50


def test_model_labels_stream_equals_batch(spark, sf0001, tmp_path):
    from reelpulse.operators.model import predict

    model = sentiment_model(spark, sf0001)
    source = str(tmp_path / "src")
    for _ in land_in_parts(spark, sf0001, source, 2):
        stream = src.relay_lines(spark, source)
        jobs.model_labels(stream, model, str(tmp_path / "out"), str(tmp_path / "ck"), DRAIN).awaitTermination()
    batch = predict(jobs.accepted_posts(load_table(spark, sf0001, "feed_lines")), model, "full_text")
    assert rows_of(spark.read.parquet(str(tmp_path / "out"))) == rows_of(batch.select("line_id", "sentiment_ml"))


def test_one_line_counts_in_three_windows(spark):
    t = dt.datetime(2026, 3, 14, 10, 0, 12)
    df = spark.createDataFrame([(1, t, "x"), (2, t, "  ")], "line_id bigint, arrived_at timestamp, value string")
    got = tl.sliding_counts(df.where(is_filled("value")), "arrived_at").orderBy("window_start").collect()
    assert [(r.window_start.time().isoformat(), r.n) for r in got] == [("09:59:50", 1), ("10:00:00", 1),
                                                                        ("10:00:10", 1)]


def _timeline(spark, starts):
    rows = [(s, s.strftime("%H:%M:%S"), 1, 2, 3) for s in starts]
    return spark.createDataFrame(rows, "window_start timestamp, time string, pos bigint, neg bigint, neu bigint")


def test_recent_windows_keep_latest_fifty(spark):
    base = dt.datetime(2026, 3, 14)
    df = _timeline(spark, [base + dt.timedelta(seconds=5 * i) for i in range(51)])
    got = tl.recent_windows(df).collect()
    assert len(got) == 50 and got[0].window_start == base + dt.timedelta(seconds=5)


def test_running_totals_cross_days(spark):
    base = dt.datetime(2026, 3, 14, 23, 59, 50)
    df = _timeline(spark, [base + dt.timedelta(seconds=5 * i) for i in range(5)])
    got = tl.cumulative_counts(df.drop("time")).orderBy("window_start").collect()
    assert [r.cum_pos for r in got] == [1, 2, 3, 4, 5]
    assert [r.cum_neu for r in got] == [3, 6, 9, 12, 15]
    share = tl.cumulative_share(tl.cumulative_counts(df.drop("time"))).first()
    assert share.pct_pos + share.pct_neg + share.pct_neu == pytest.approx(100.0)


def test_upsert_table_keeps_newest_rows_in_few_folders(spark, tmp_path):
    table, totals = tmp_path / "totals", {}
    write = batch_writer(str(table), ["word"], group_batches=4)
    for batch_id in range(21):
        if batch_id in (6, 12):  # a restart, which repeats the last batch
            write = batch_writer(str(table), ["word"], group_batches=4)
            write(changed, batch_id - 1)
        rows = {f"w{batch_id % 5}": batch_id, "all": batch_id, f"once {batch_id}": 1}
        totals |= rows
        changed = spark.createDataFrame(list(rows.items()), KEYWORDS)
        write(changed, batch_id)
        assert {r.word: r.n for r in latest(spark, str(table), ["word"], KEYWORDS).collect()} == totals
    # two groups in use, and those that the two restarts left
    assert len(list(table.iterdir())) <= 5
    assert all(len(list(group.iterdir())) <= 4 for group in table.iterdir())
    assert latest(spark, str(tmp_path / "none"), ["word"], KEYWORDS).isEmpty()


def test_partial_counts_add_up_over_groups_and_restarts(spark, tmp_path):
    table, expected = str(tmp_path / "counts"), {}
    write = batch_writer(table, ["word"], group_batches=3, combine=summed)
    for batch_id in range(8):
        if batch_id == 4:  # a restart, which repeats the last batch
            write = batch_writer(table, ["word"], group_batches=3, combine=summed)
            write(added, batch_id - 1)
        rows = {f"w{batch_id % 3}": batch_id, "all": 1}
        added = spark.createDataFrame(list(rows.items()), KEYWORDS)
        write(added, batch_id)
        expected = {word: expected.get(word, 0) + rows.get(word, 0) for word in expected | rows}
        assert {r.word: r.n for r in totals(spark, table, ["word"], KEYWORDS).collect()} == expected


def test_lines_that_come_days_late_count_in_their_windows(spark, tmp_path):
    source, start = str(tmp_path / "src"), dt.datetime(2026, 3, 14, 10)
    for i, days in enumerate((0, 9, 2, 0)):
        at = start + dt.timedelta(days=days)
        lines = spark.createDataFrame([(10 * i + n, at + dt.timedelta(seconds=7 * n), "x") for n in range(5)], FEED_LINES_SCHEMA)
        lines.write.mode("append").parquet(source)
        query = jobs.sliding_volume(src.relay_lines(spark, source), str(tmp_path / "volume"), str(tmp_path / "ck"), DRAIN)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    assert rows_of(volume_of(spark, str(tmp_path / "volume"))) == rows_of(tl.sliding_counts(spark.read.parquet(source), "arrived_at"))


def test_followers_do_not_see_unfinished_batches(spark, tmp_path):
    log = tmp_path / "log"
    rows = spark.createDataFrame([("a", 1)], KEYWORDS)
    rows.write.parquet(str(log / "batch_id=0"))
    rows.write.parquet(str(log / "_unfinished-1"))  # a crash came before it got its name
    jobs.append_to_files(jobs.follow_log(spark, str(log), KEYWORDS), str(tmp_path / "out"), str(tmp_path / "ck"), DRAIN).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == jobs.read_log(spark, str(log), KEYWORDS).count() == 1


def test_numbers_stay_unique_with_more_tasks_than_there_is_room_for(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "NUMBERING_TASKS", 2)
    (tmp_path / "src").mkdir()
    (tmp_path / "src/a.txt").write_text("\n".join("abcdefgh"), encoding="utf-8")  # made up for the test
    lines = src.text_lines(spark, str(tmp_path / "src")).repartition(8)
    jobs.land_text_lines(lines, str(tmp_path / "landed"), str(tmp_path / "ck"), DRAIN).awaitTermination()
    ids = [r.line_id for r in jobs.read_log(spark, str(tmp_path / "landed"), FEED_LINES_SCHEMA).collect()]
    assert len(set(ids)) == 8 and {i >> 28 for i in ids} == {0, 1}


def test_live_job_processes_all_lines_before_it_stops(spark, sf0001, tmp_path):
    source, out, stop = tmp_path / "text", str(tmp_path / "out"), threading.Event()
    source.mkdir()

    def send(name, *texts):
        # relay lines made up for the test
        lines = [f'{{"id": "{i}", "text": "{t}", "timestamp": ""}}' for i, t in enumerate(texts)]
        (tmp_path / name).write_text("\n".join([*lines, "{bad", ""]), encoding="utf-8")
        (tmp_path / name).rename(source / name)

    def relay():
        send("a.txt", "good day", "good night")
        while not (tmp_path / "out/labels").exists():
            time.sleep(0.2)
        send("b.txt", "good morning")
        stop.set()

    args = spark, src.text_lines(spark, str(source)), lexicon(spark, sf0001), sentiment_model(spark, sf0001), out, stop
    sender = threading.Thread(target=relay)
    sender.start()
    assert run_live(*args, every=1)
    sender.join()
    expected = {"good": 3, "night": 1, "morning": 1}
    for sent in (3, 4):
        words = {r.word: r.n for r in latest(spark, f"{out}/keywords", ["word"], KEYWORDS).collect()}
        assert expected.items() <= words.items()
        assert sum(r.n for r in latest(spark, f"{out}/labels", ["sentiment"], LABELS).collect()) == sent
        assert spark.read.option("header", True).csv(f"{out}/results").count() == sent
        if sent == 3:  # a second run goes on with what came in between
            send("c.txt", "good evening")
            expected = {"good": 4, "evening": 1}
            assert run_live(*args, every=1)


def test_stream_jobs_read_a_table_folder(spark, sf0001, tmp_path):
    from reelpulse.plans import streams

    folder = tmp_path / "tables"
    load_table(spark, sf0001, "feed_lines").repartition(3).write.parquet(str(folder / "feed_lines.parquet"))
    landed = streams.land_feed_lines(spark, str(folder))
    assert rows_of(landed) == rows_of(load_table(spark, sf0001, "feed_lines"))


def test_text_line_stream_and_csv_log(spark, sf0001, tmp_path):
    folder = tmp_path / "text"
    folder.mkdir()
    # made-up relay lines for the test
    (folder / "a.txt").write_text('{"id": "1", "text": "good day", "timestamp": ""}\n\n{bad\n', encoding="utf-8")
    lines = src.text_lines(spark, str(folder)).select(F.lit(7).cast("bigint").alias("line_id"), F.current_timestamp().alias("arrived_at"), "value")
    out = str(tmp_path / "csvlog")
    jobs.scored_log(lines, lexicon(spark, sf0001), sentiment_model(spark, sf0001), out, str(tmp_path / "ck"),
                    DRAIN, fmt="csv").awaitTermination()
    back = spark.read.option("header", True).csv(out).collect()
    assert [(r.text, r.sentiment_tb) for r in back] == [("good day", "Positif")]
