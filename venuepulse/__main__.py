"""Command line: run a job or a query with ``python -m venuepulse``, or submit this file with spark-submit.

Examples::

    python -m venuepulse friend-ratings --friendships F.parquet --ratings R.parquet --out /shared/friend
    python -m venuepulse located-ratings --export /shared/friend/friend_averages_csv \\
        --venues V.parquet --out /shared/friend/locations
    python -m venuepulse visits-stream --messages /landing/messages --venues V.parquet \\
        --out /shared/visits --checkpoint /shared/checkpoints/visits --show 5
    python -m venuepulse replay --checkins C.parquet --to /landing/messages --progress /shared/replay
    python -m venuepulse query top_venues_by_category --tables /data/checkins --out /shared/top
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from venuepulse import schemas
from venuepulse.plans import jobs, live, queries
from venuepulse.plans.archive import archive_checkins
from venuepulse.plans.erasure import erase_accounts, outdated_versions, store_people
from venuepulse.plans.tables import Tables
from venuepulse.session import build_session
from venuepulse.sources.sinks import append_new, publish_checkins
from venuepulse.streaming import jobs as stream_jobs
from venuepulse.streaming.compaction import FOLD_EVERY, fold_old_batches
from venuepulse.streaming.replay import replay_history
from venuepulse.streaming.service import FEATURES, ON_REQUEST, LiveService
from venuepulse.streaming.sources import message_stream


def _serving_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--serve-format", default=None, help="also append rows that are new to a store of this data source format")
    parser.add_argument("--serve-option", action="append", default=[], metavar="NAME=VALUE", help="option of that store; repeatable")


def _serve(result: DataFrame, args: argparse.Namespace) -> None:
    """Append what is new in a job's result to the serving store named on the command line, if any."""
    if args.serve_format:
        options = dict(option.split("=", 1) for option in args.serve_option)
        append_new(result, args.serve_format, **options)


def _messages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.kafka_servers:
        return message_stream(spark, fmt="kafka", subscribe=args.messages, **{"kafka.bootstrap.servers": args.kafka_servers})
    return message_stream(spark, args.messages, create=True)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="venuepulse", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; taken from spark-submit when omitted")
    parser.add_argument("--log-level", default="ERROR", help="Spark log level (ERROR, WARN, INFO)")
    sub = parser.add_subparsers(dest="command", required=True)

    friend = sub.add_parser("friend-ratings", help="store friend rating rows and friend averages")
    friend.add_argument("--friendships", required=True)
    friend.add_argument("--ratings", required=True)
    friend.add_argument("--out", required=True)
    friend.add_argument("--fragment", default=None, help="keep users whose id contains these digits")

    friend.add_argument("--sep", default=None, help="the inputs are text with this separator, not Parquet")
    _serving_options(friend)

    located = sub.add_parser("located-ratings", help="friend averages with venue coordinates")
    located.add_argument("--export", required=True, help="folder of the comma export of friend averages")
    located.add_argument("--venues", required=True)
    located.add_argument("--out", required=True)
    located.add_argument("--sep", default=None, help="the venues are text with this separator, not Parquet")
    _serving_options(located)

    both = sub.add_parser("friend-map", help="friend ratings with venue coordinates from three inputs, in one run")
    for name in ("--friendships", "--ratings", "--venues", "--out"):
        both.add_argument(name, required=True)
    both.add_argument("--sep", default=None, help="the inputs are text with this separator, not Parquet")
    _serving_options(both)

    visits = sub.add_parser("visits-stream", help="per-batch visit counts from the message feed")
    visits.add_argument("--messages", required=True, help="folder of message files, or a Kafka topic")
    visits.add_argument("--kafka-servers", default=None, help="read the topic --messages from these brokers")
    visits.add_argument("--venues", required=True)
    visits.add_argument("--out", required=True)
    visits.add_argument("--checkpoint", required=True)
    visits.add_argument("--every", default="5 seconds")
    visits.add_argument("--unlocated", action="store_true", help="keep venues missing from the venue table")
    visits.add_argument("--show", type=int, default=0, metavar="N", help="log the first N counts of each micro-batch")
    visits.add_argument("--once", action="store_true", help="stop after the messages that are there now")

    features = sub.add_parser("live", help="run the live features side by side on the message feed")
    features.add_argument("--messages", required=True, help="folder of message files, or a Kafka topic")
    features.add_argument("--kafka-servers", default=None, help="read the topic --messages from these brokers")
    features.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    features.add_argument("--out", required=True, help="folder of the live tables and checkpoints, the same after a stop")
    features.add_argument("--feature", action="append", choices=FEATURES + ON_REQUEST, help="only this one; repeatable")
    features.add_argument("--every", default="5 seconds")
    features.add_argument("--once", action="store_true", help="stop after the messages that are there now")

    replay = sub.add_parser("replay", help="publish a table of check-ins as messages, one text line each")
    replay.add_argument("--checkins", required=True)
    replay.add_argument("--to", required=True, help="new folder of text files, or a Kafka topic")
    replay.add_argument("--kafka-servers", default=None, help="publish to the topic --to at these brokers")
    replay.add_argument("--progress", default=None, metavar="FOLDER",
                        help="send piece by piece into a feed that live commands read, and remember here what was sent")
    replay.add_argument("--pieces", type=int, default=12, help="with --progress: number of pieces, about")
    replay.add_argument("--every", default="5 seconds", help="with --progress: time between two pieces")

    refresh = sub.add_parser("refresh", help="rebuild all serving tables in one run, for a nightly schedule")
    refresh.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    refresh.add_argument("--out", required=True, help="folder of the serving tables, the same for every run")

    archive = sub.add_parser("archive", help="add the feed's check-ins to the stored history, for a nightly schedule")
    archive.add_argument("--messages", required=True, help="folder of message files")
    archive.add_argument("--tables", required=True, help="folder holding <table>.parquet; the history is kept there")

    compact = sub.add_parser("compact", help="fold old batches of a located visit count, also while it runs")
    compact.add_argument("--visits", required=True, help="the --out folder of visits-stream")
    compact.add_argument("--keep", type=int, default=FOLD_EVERY, help="newest batch ids that stay as they are")

    erase = sub.add_parser("erase", help="erase closed accounts from a store of all tables that name people")
    erase.add_argument("--ids", required=True, help="text file with one user id per line")
    erase.add_argument("--store", required=True, help="folder of the store")
    erase.add_argument("--tables", default=None, help="start the store from this folder of <table>.parquet")

    query = sub.add_parser("query", help="run one named query over a folder of tables and store it")
    query.add_argument("name")
    query.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    query.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen job or query."""
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel(args.log_level)
    if args.command == "friend-ratings":
        out = jobs.FriendRatingOutputs.under(args.out)
        _serve(jobs.friend_ratings_batch_job(spark, args.friendships, args.ratings, out, args.fragment, args.sep), args)
    elif args.command == "located-ratings":
        _serve(jobs.located_friend_ratings_job(spark, args.export, args.venues, args.out, args.sep), args)
    elif args.command == "friend-map":
        _serve(jobs.friend_map_job(spark, args.friendships, args.ratings, args.venues, args.out, args.sep), args)
    elif args.command == "replay":
        checkins = spark.read.schema(schemas.CHECKINS).parquet(args.checkins)
        brokers = {"kafka.bootstrap.servers": args.kafka_servers}
        if args.progress:
            feed = {"fmt": "kafka", **brokers} if args.kafka_servers else {}
            replay_history(checkins, args.to, args.progress, args.pieces, args.every, **feed)
        elif args.kafka_servers:
            publish_checkins(checkins, args.to, "kafka", topic=args.to, **brokers)
        else:
            publish_checkins(checkins, args.to)
    elif args.command == "refresh":
        t = Tables(spark, args.tables)
        jobs.refresh_serving_tables(spark, t.checkins, t.friendships, t.ratings, t.venues, args.out).show(truncate=False)
    elif args.command == "archive":
        t = Tables(spark, args.tables)
        archive_checkins(spark, spark.read.schema(schemas.CHECKIN_MESSAGES).parquet(args.messages), t.checkins, args.tables)
    elif args.command == "compact":
        fold_old_batches(spark, args.visits, stream_jobs.fold_visits, args.keep)
    elif args.command == "erase":
        if args.tables:
            t = Tables(spark, args.tables)
            store_people(t.members, t.friendships, t.ratings, t.checkins, args.store)
        erase_accounts(spark, spark.read.schema("user_id long").csv(args.ids), args.store)
        print("delete to complete the erasure:", *outdated_versions(spark, args.store), sep="\n")
    elif args.command == "live":
        service = LiveService(spark, args.tables, args.out)
        running = service.start(_messages(spark, args), args.feature or FEATURES, args.every, available_now=args.once)
        for query in running:
            query.awaitTermination()
    elif args.command == "visits-stream":
        messages = _messages(spark, args)
        venues = spark.read.schema(schemas.VENUES).parquet(args.venues)
        if args.show:
            logging.basicConfig(format="%(message)s")
            stream_jobs.log.setLevel(logging.INFO)
        stream_jobs.venue_visits_stream_job(messages, venues, args.out, args.checkpoint, every=args.every, available_now=args.once,
                                            located=not args.unlocated, show=args.show).awaitTermination()
    else:
        plan = getattr(queries, args.name, None) or getattr(live, args.name, None)
        if plan is None:
            raise SystemExit(f"unknown query {args.name}")
        plan(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
