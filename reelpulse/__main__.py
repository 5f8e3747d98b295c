"""Run one job on a folder of tables and write its result.

    python -m reelpulse catalog.genre_type_counts /data/tables /data/out
    python -m reelpulse posts.lexicon_distribution /data/tables /data/out --format csv --master "local[8]"

The job is named as ``<module>.<function>`` of ``reelpulse.plans`` (for
example ``catalog.top_genres``, ``posts.sentiment_timeline``,
``model.score_posts``, ``streams.running_keyword_counts``).
"""

from __future__ import annotations

import argparse
import importlib

from reelpulse.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function of reelpulse.plans")
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master; the environment's when omitted")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"reelpulse.plans.{module_name}"), function_name)
    spark = build_session(f"reelpulse-{args.job}", args.master)
    result = job(spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
