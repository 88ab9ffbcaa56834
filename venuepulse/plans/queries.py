"""Batch queries over a folder of tables, one function per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuepulse.functions import epoch_bucket
from venuepulse.operators import (
    backtest,
    quality,
    rankings,
    rating_model,
    scorecard,
    sketches,
    social,
    stays,
    traffic,
    visitors,
)
from venuepulse.plans import jobs
from venuepulse.plans.archive import archive_checkins
from venuepulse.plans.tables import Tables
from venuepulse.session import new_work_dir
from venuepulse.sources import messages as msg
from venuepulse.sources.scratch import stored
from venuepulse.sources.sinks import publish_checkins, read_latest, write_version

# The digit string of the project's one-user-slice batch run.
DEFAULT_FRAGMENT = "56627"


# Friend ratings -------------------------------------------------------------------

def friend_rating_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating by every friend of every user, one row per edge and rating."""
    t = Tables(spark, base_dir)
    return social.friend_rating_rows(t.friendships, t.ratings)


def friend_rating_rows_matching(spark: SparkSession, base_dir: str, fragment: str = DEFAULT_FRAGMENT) -> DataFrame:
    """Friend rating rows of users whose decimal id contains ``fragment``."""
    t = Tables(spark, base_dir)
    edges = social.users_matching(t.friendships, fragment)
    return social.friend_rating_rows(edges, t.ratings)


def friend_ratings_batch_job(spark: SparkSession, base_dir: str, fragment: str | None = None) -> DataFrame:
    """Run the friend-rating job into a fresh folder and return the served averages."""
    t = Tables(spark, base_dir)
    out = jobs.FriendRatingOutputs.under(new_work_dir(spark, "friend-ratings"))
    served = jobs.friend_ratings_batch_job(spark, t.path("friendships"), t.path("ratings"), out, fragment)
    return served.select("user_id", "venue_id", "rating")


def _located(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    root = new_work_dir(spark, "located-ratings")
    out = jobs.FriendRatingOutputs.under(root)
    jobs.friend_ratings_batch_job(spark, t.path("friendships"), t.path("ratings"), out)
    return jobs.located_friend_ratings_job(spark, out.export, t.path("venues"), f"{root}/friend_rating_locations")


def located_friend_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run both friend-rating jobs and return the averages with venue coordinates."""
    return _located(spark, base_dir).select("user_id", "venue_id", "rating", "latitude", "longitude")


def parse_friend_average_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export friend averages as comma text and parse the export back."""
    t = Tables(spark, base_dir)
    out = jobs.FriendRatingOutputs.under(new_work_dir(spark, "friend-average-export"))
    jobs.friend_ratings_batch_job(spark, t.path("friendships"), t.path("ratings"), out)
    return jobs.read_friend_average_export(spark, out.export)


def user_friend_rating_map_query(spark: SparkSession, base_dir: str, user_id: int | None = None) -> DataFrame:
    """One user's map rows; by default the user with the most located friend ratings.

    Only that user's edges enter the friend join.
    """
    t = Tables(spark, base_dir)
    if user_id is None:
        busiest = (friend_ratings_located(spark, base_dir).groupBy("user_id").count()
                   .orderBy(F.desc("count"), F.asc("user_id")).limit(1).collect())
        user_id = busiest[0]["user_id"] if busiest else -1
    averages = social.friend_averages(social.for_user(t.friendships, user_id), t.ratings)
    return jobs.user_friend_rating_map(social.locate_ratings(averages, t.venues), user_id)


def friend_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and friend: ratings the friend contributed and their mean."""
    t = Tables(spark, base_dir)
    return social.friend_activity(t.friendships, t.ratings)


def user_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and venue category: friend rating rows at known venues."""
    t = Tables(spark, base_dir)
    return social.user_category_counts(t.friendships, t.ratings, t.venues)


def friend_averages_incremental(spark: SparkSession, base_dir: str, split_at: str = "2025-01-01 00:00:00") -> DataFrame:
    """Run one folds ratings before ``split_at``; run two folds the rest."""
    t = Tables(spark, base_dir)
    store = jobs.IncrementalAverages.under(new_work_dir(spark, "incremental-averages"))
    early, late = _split_ratings_at(t.ratings, split_at)
    jobs.update_friend_averages(spark, t.friendships, early, store, delivery=1)
    return jobs.update_friend_averages(spark, t.friendships, late, store, delivery=2).select(
        "user_id", "venue_id", "rating")


def venue_verdicts(spark: SparkSession, base_dir: str, threshold: float = 3.5) -> DataFrame:
    """recommend / not_recommend / unknown for every friend average."""
    t = Tables(spark, base_dir)
    return rankings.venue_verdicts(t.friendships, t.ratings, threshold)


def venue_recommendations(spark: SparkSession, base_dir: str, threshold: float = 3.5, n: int = 10) -> DataFrame:
    """Each user's top unrated venues by friend average at or above ``threshold``."""
    t = Tables(spark, base_dir)
    return rankings.venue_recommendations(t.friendships, t.ratings, threshold, n)


# Social graph ----------------------------------------------------------------------

def friend_degree_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct followers, followed ids and mutual friendships per id."""
    return social.friend_degree_stats(Tables(spark, base_dir).friendships)


def reciprocal_friendships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of users who follow each other."""
    return social.reciprocal_friendships(Tables(spark, base_dir).friendships)


def friend_circles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of the friendship graph, ignoring direction."""
    return social.friend_circles(Tables(spark, base_dir).friendships)


def friendship_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct directed edges between two different known members."""
    t = Tables(spark, base_dir)
    return social.friendship_cleanup(t.friendships, t.members)


# Ratings -----------------------------------------------------------------------------

def ratings_latest(spark: SparkSession, base_dir: str, split_at: str = "2025-01-01 00:00:00") -> DataFrame:
    """Merge the events in two loads (before and after ``split_at``) into the current table."""
    t = Tables(spark, base_dir)
    target = f"{new_work_dir(spark, 'current-ratings')}/current_ratings"
    early, late = _split_ratings_at(t.ratings, split_at)
    jobs.merge_current_ratings(spark, early, target)
    return jobs.merge_current_ratings(spark, late, target)


def _split_ratings_at(ratings: DataFrame, split_at: str) -> tuple[DataFrame, DataFrame]:
    """Ratings before a UTC time, and all others."""
    cut = F.to_timestamp(F.lit(split_at + "Z"), "yyyy-MM-dd HH:mm:ssX")
    time = F.col("rated_at")
    return ratings.where(time < cut), ratings.where((time >= cut) | time.isNull())


def rating_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag every rating with a quarantine reason and store usable and quarantined rows apart."""
    t = Tables(spark, base_dir)
    root = new_work_dir(spark, "rating-quarantine")
    tagged = quality.rating_quarantine(t.ratings, t.venues)
    return jobs.split_ratings(spark, tagged, f"{root}/usable_ratings", f"{root}/quarantined_ratings")


def venue_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raters, mean score and five-star count per venue over valid current ratings."""
    return quality.venue_rating_stats(Tables(spark, base_dir).ratings)


# Venues and check-in history ----------------------------------------------------------

def venue_dimension_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conform the venue dimension and store it as a table keyed (sorted) by venue_id."""
    conformed = quality.venue_dimension_conform(Tables(spark, base_dir).venues)
    target = f"{new_work_dir(spark, 'venue-dimension')}/venues_conformed"
    write_version(conformed, target, sort_keys=["venue_id"])
    return read_latest(spark, target)


def venues_in_box(spark: SparkSession, base_dir: str) -> DataFrame:
    """Venues inside the city box."""
    return traffic.venues_in_box(Tables(spark, base_dir).venues)


def checkins_in_box(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-ins at venues inside the city box."""
    t = Tables(spark, base_dir)
    return traffic.checkins_in_box(t.checkins, t.venues)


def checkin_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per check-in id."""
    return quality.checkin_dedup(Tables(spark, base_dir).checkins)


def live_checkins_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The check-in history after the live feed's check-ins were added to it."""
    t = Tables(spark, base_dir)
    return archive_checkins(spark, t.messages, t.checkins, new_work_dir(spark, "checkin-archive"))


def checkin_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per known defect of the check-in history."""
    t = Tables(spark, base_dir)
    return quality.checkin_quality_report(t.checkins, t.venues, t.members)


def checkin_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` check-ins by time, numbered."""
    return quality.checkin_preview(Tables(spark, base_dir).checkins, n)


def orphan_checkins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-ins at venue ids missing from the venue table, per venue id."""
    t = Tables(spark, base_dir)
    return traffic.orphan_checkins(t.checkins, t.venues)


def venue_visit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-in rows per venue id."""
    return traffic.visit_counts(Tables(spark, base_dir).checkins)


def crowd_tier_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known venues per crowd tier by historical check-ins."""
    t = Tables(spark, base_dir)
    return traffic.crowd_tier_histogram(t.checkins, t.venues)


def daily_venue_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-ins per venue and UTC day."""
    return traffic.daily_venue_visits(Tables(spark, base_dir).checkins)


def venue_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-ins per venue and UTC hour of day."""
    return traffic.venue_hourly_profile(Tables(spark, base_dir).checkins)


def category_daily_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-ins per normalised category and UTC day."""
    t = Tables(spark, base_dir)
    return traffic.category_daily_visits(t.checkins, t.venues)


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users and check-ins per UTC day."""
    return traffic.daily_active_users(Tables(spark, base_dir).checkins)


def daily_active_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched distinct users per UTC day (within 2%)."""
    return sketches.daily_active_users_approx(Tables(spark, base_dir).checkins)


def user_checkin_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: check-ins, distinct venues, first and last time."""
    return traffic.user_checkin_summary(Tables(spark, base_dir).checkins)


def venue_distinct_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users per venue."""
    return traffic.venue_distinct_visitors(Tables(spark, base_dir).checkins)


def venue_distinct_visitors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched distinct users per venue (within 5%, exact up to 100)."""
    return sketches.venue_distinct_visitors_approx(Tables(spark, base_dir).checkins)


def venue_checkin_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean device position per venue and its distance from the listed position."""
    t = Tables(spark, base_dir)
    return traffic.venue_checkin_centroids(t.checkins, t.venues)


def venue_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic, audience, rating and crowd tier for every venue."""
    t = Tables(spark, base_dir)
    return scorecard.venue_scorecard(t.venues, t.checkins, t.ratings)


def checkin_replay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every check-in to a text folder and return the published payloads."""
    target = f"{new_work_dir(spark, 'checkin-replay')}/messages"
    publish_checkins(Tables(spark, base_dir).checkins, target)
    return spark.read.text(target).select(F.col("value").alias("payload"))


# Rankings ------------------------------------------------------------------------------

def top_venues_by_category(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` venues per normalised category by check-ins."""
    t = Tables(spark, base_dir)
    return rankings.top_venues_by_category(t.checkins, t.venues, n)


def friends_top_venues_by_category(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per user, top ``n`` venues per category by check-ins of followed people."""
    t = Tables(spark, base_dir)
    return rankings.friends_top_venues_by_category(t.checkins, t.friendships, t.venues, n)


def classify_visitors(spark: SparkSession, base_dir: str, radius_km: float = 50.0) -> DataFrame:
    """Check-ins labelled local, tourist or unknown by distance from home."""
    t = Tables(spark, base_dir)
    return visitors.classify_visitors(t.checkins, t.members, t.venues, radius_km)


def venue_local_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locals, tourists, unknowns and the local share per venue."""
    return visitors.venue_local_share(classify_visitors(spark, base_dir))


def top_venues_by_visitor_group(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` venues for each visitor group."""
    return visitors.top_venues_by_visitor_group(classify_visitors(spark, base_dir), n)


def recommendation_backtest(spark: SparkSession, base_dir: str, cutoff: str = "2025-07-01 00:00:00+00:00") -> DataFrame:
    """How often friends' recommendations from before ``cutoff`` were followed by a visit, next to the busiest venues."""
    t = Tables(spark, base_dir)
    return backtest.recommendation_backtest(t.checkins, t.friendships, t.ratings, F.lit(cutoff).cast("timestamp"))


def venue_rating_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted and true current ratings of a tenth of all user and venue pairs, learned from the others."""
    current = stored(quality.valid_current_ratings(Tables(spark, base_dir).ratings).select("user_id", "venue_id", "rating"), "current-ratings")
    held_out = (F.col("user_id") + F.col("venue_id")) % 10 == 0
    model = rating_model.fit_rating_model(current.where(~held_out))
    return rating_model.predict_ratings(current.where(held_out), model).select("user_id", "venue_id", "rating", "prediction")


def nightly_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild all serving tables in one run; per table its name, rows and distinct venues."""
    t = Tables(spark, base_dir)
    return jobs.refresh_serving_tables(spark, t.checkins, t.friendships, t.ratings, t.venues, new_work_dir(spark, "serving"))


# Stays ---------------------------------------------------------------------------------

def user_stays(spark: SparkSession, base_dir: str, max_stay: str = "2 hours") -> DataFrame:
    """Stays: each check-in until the user's next one or ``max_stay``."""
    return stays.user_stays(Tables(spark, base_dir).checkins, max_stay)


def crowded_venues(spark: SparkSession, base_dir: str, size: str = "1 hour", n: int = 10) -> DataFrame:
    """Top ``n`` venues per window by distinct users staying, then time spent."""
    return stays.crowded_venues(user_stays(spark, base_dir), size, n)


def stay_length_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per venue: stay count and approximate median and 90th percentile length."""
    return stays.stay_length_quantiles(user_stays(spark, base_dir))


# Message feed, read as a table -----------------------------------------------------------

def parse_checkin_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed check-ins of the valid messages, message identity kept."""
    return msg.parse_checkin_messages(Tables(spark, base_dir).messages)


def checkin_message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined messages, written to their own table and read back."""
    bad = msg.quarantine_checkin_messages(Tables(spark, base_dir).messages)
    target = f"{new_work_dir(spark, 'message-quarantine')}/quarantined_messages"
    write_version(bad, target)
    return read_latest(spark, target)


def drop_blank_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages holding a character other than white space, text unchanged."""
    return msg.drop_blank_messages(Tables(spark, base_dir).messages)


def message_rate_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages received per UTC minute, split into valid and rejected."""
    tagged = msg.tag_messages(Tables(spark, base_dir).messages)
    return tagged.groupBy(epoch_bucket(F.col("received_at"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNull()).alias("valid")
    ).withColumn("rejected", F.col("messages") - F.col("valid"))


def friend_ratings_located(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friend averages of every user with venue coordinates, as one lazy plan."""
    t = Tables(spark, base_dir)
    return social.locate_ratings(social.friend_averages(t.friendships, t.ratings), t.venues)


def venue_visit_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-ins per venue and week with the previous week's count and the change."""
    return traffic.venue_visit_trends(Tables(spark, base_dir).checkins)


def friend_rating_coverage(spark: SparkSession, base_dir: str, threshold: float = 3.5) -> DataFrame:
    """Per user: friend-rated venues, those the user rated, those recommendable."""
    t = Tables(spark, base_dir)
    return rankings.friend_rating_coverage(social.friend_averages(t.friendships, t.ratings), t.ratings, threshold)


def recommendations_by_category(spark: SparkSession, base_dir: str, threshold: float = 3.5, n: int = 10) -> DataFrame:
    """Each user's top ``n`` unrated venues per category by friend average."""
    t = Tables(spark, base_dir)
    return rankings.recommend_by_category(social.friend_averages(t.friendships, t.ratings), t.ratings, t.venues,
                                          threshold, n)


def friend_suggestions(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Whom to follow: the members most often followed by those a user follows."""
    return rankings.friend_suggestions(stored(friendship_cleanup(spark, base_dir), "friendships"), n)


def member_home_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likely homes of members who gave none, stored apart from the members table."""
    t = Tables(spark, base_dir)
    target = f"{new_work_dir(spark, 'home-estimates')}/home_estimates"
    write_version(visitors.member_home_estimates(t.members, t.checkins), target, sort_keys=["user_id"])
    return read_latest(spark, target)
