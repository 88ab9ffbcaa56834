"""The command line runs a named query and the friend-rating job from input paths."""

from __future__ import annotations

import subprocess
import sys

from pyspark.sql import functions as F

from tests.conftest import data_dir
from venuepulse import schemas
from venuepulse.__main__ import main
from venuepulse.plans import live, queries
from venuepulse.plans.tables import Tables
from venuepulse.sources.keyed import read_keyed
from venuepulse.streaming.jobs import stored_visit_totals
from venuepulse.streaming.service import FEATURES, LiveService


def test_query_command_stores_the_query(spark, scratch_dir):
    base = data_dir("sf0.001")
    main(["--log-level", "ERROR", "query", "top_venues_by_category", "--tables", base, "--out", f"{scratch_dir}/top"])
    stored = spark.read.parquet(f"{scratch_dir}/top")
    assert stored.exceptAll(queries.top_venues_by_category(spark, base)).count() == 0
    assert stored.count() == queries.top_venues_by_category(spark, base).count()


def test_friend_ratings_command_runs_from_paths(spark, scratch_dir):
    base = data_dir("sf0.001")
    main(["--log-level", "ERROR", "friend-ratings", "--friendships", f"{base}/friendships.parquet",
          "--ratings", f"{base}/ratings.parquet", "--out", f"{scratch_dir}/friend"])
    served = read_keyed(spark, f"{scratch_dir}/friend/friend_averages", schemas.FRIEND_AVERAGES).select("user_id", "venue_id", "rating")
    expect = queries.friend_ratings_batch_job(spark, base)
    assert served.exceptAll(expect).count() == 0 and expect.exceptAll(served).count() == 0


def test_friend_ratings_command_reads_text_and_serves_the_result(spark, scratch_dir):
    base = data_dir("sf0.001")
    for name, columns in (("friendships", ["friend_id", "user_id"]), ("ratings", ["user_id", "venue_id", "rating"])):
        spark.read.parquet(f"{base}/{name}.parquet").select(columns).write.option("sep", "|").csv(f"{scratch_dir}/{name}")
    main(["friend-ratings", "--friendships", f"{scratch_dir}/friendships", "--ratings", f"{scratch_dir}/ratings", "--sep", "|",
          "--out", f"{scratch_dir}/friend", "--serve-format", "json", "--serve-option", f"path={scratch_dir}/served"])
    served = spark.read.schema("user_id long, venue_id long, rating double").json(f"{scratch_dir}/served")
    expect = queries.friend_ratings_batch_job(spark, base)
    assert served.exceptAll(expect).count() == 0 and expect.exceptAll(served).count() == 0


def test_replay_command_publishes_every_checkin(spark, scratch_dir):
    base = data_dir("sf0.001")
    main(["replay", "--checkins", f"{base}/checkins.parquet", "--to", f"{scratch_dir}/messages"])
    assert spark.read.text(f"{scratch_dir}/messages").count() == spark.read.parquet(f"{base}/checkins.parquet").count()


def test_paced_replay_is_counted_while_it_is_sent(spark, scratch_dir):
    base, feed = data_dir("odd"), f"{scratch_dir}/feed"
    checkins = f"{base}/checkins.parquet"
    replay = ["replay", "--checkins", checkins, "--to", feed, "--progress", f"{scratch_dir}/replay", "--pieces", "3", "--every", "1 second"]
    count = ["visits-stream", "--messages", feed, "--venues", f"{base}/venues.parquet", "--out", f"{scratch_dir}/visits",
             "--checkpoint", f"{scratch_dir}/checkpoint", "--once"]
    sender = subprocess.Popen([sys.executable, "-m", "venuepulse", "--master", "local[2]", *replay])
    while sender.poll() is None:  # each run goes on where the last one stopped
        main(count)
    assert sender.returncode == 0
    main(replay)  # everything has been sent, so this sends nothing
    main(count)
    found = stored_visit_totals(spark, f"{scratch_dir}/visits").select("venue_id", "visits")
    expect = queries.venue_visit_counts(spark, base).join(Tables(spark, base).venues.select("venue_id"), "venue_id", "left_semi")
    assert found.exceptAll(expect).isEmpty() and expect.where("visits > 0").exceptAll(found).isEmpty() and not found.isEmpty()


def test_friend_map_command_twice_leaves_all_tables_as_they_are(spark, scratch_dir):
    base = data_dir("sf0.001")
    for name, columns in (("friendships", ["friend_id", "user_id"]), ("ratings", ["user_id", "venue_id", "rating"]),
                          ("venues", ["venue_id", "latitude", "longitude"])):
        spark.read.parquet(f"{base}/{name}.parquet").select(columns).write.option("sep", "|").csv(f"{scratch_dir}/{name}")
    expect = queries.located_friend_ratings_job(spark, base)
    for _ in range(2):
        main(["friend-map", "--sep", "|", "--out", f"{scratch_dir}/map", "--serve-format", "orc", "--serve-option", f"path={scratch_dir}/served",
              *[part for name in ("friendships", "ratings", "venues") for part in (f"--{name}", f"{scratch_dir}/{name}")]])
        for found in (spark.read.orc(f"{scratch_dir}/served"), read_keyed(spark, f"{scratch_dir}/map/friend_rating_locations", expect.schema)):
            found = found.select(expect.columns)
            assert found.exceptAll(expect).isEmpty() and expect.exceptAll(found).isEmpty()


def test_live_command_resumes_and_equals_the_single_features(spark, scratch_dir):
    base, feed = data_dir("odd"), f"{scratch_dir}/feed"
    messages = spark.read.schema(schemas.CHECKIN_MESSAGES).parquet(f"{base}/checkin_messages.parquet")
    for late in (True, False):  # half of the partitions, a stop, then the others
        messages.where(F.col("topic_partition") % 2 == int(late)).coalesce(1).write.mode("append").parquet(feed)
        main(["live", "--messages", feed, "--tables", base, "--out", f"{scratch_dir}/live", "--once"])
    service = LiveService(spark, base, f"{scratch_dir}/live")
    for name in FEATURES:
        found, expect = service.read(name), getattr(live, name)(spark, base)
        assert found.columns == expect.columns
        assert found.exceptAll(expect).isEmpty() and expect.exceptAll(found).isEmpty() and not found.isEmpty(), name
