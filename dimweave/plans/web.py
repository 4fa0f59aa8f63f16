"""Web request activity: validation, daily activity, date lists, bitmasks, checks.

Only requests whose event_time is valid count; the day is its date part.
User ids are decimal(20,0) (they exceed a signed long) and are written as
their digits.  The browser of a request comes from the devices lookup; a
device registered under several browsers counts under each.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.functions.bits import active_within
from dimweave.functions.ids import decimal_text
from dimweave.functions.time import event_day, event_time_problem, event_time_valid
from dimweave.operators.activity import (
    cohort_retention,
    daily_activity,
    date_spine,
    datelist_as_of,
    datelist_backfill,
    datelist_bitmask,
    datelist_step,
)
from dimweave.operators.dedupe import distinct_log_rows
from dimweave.operators.lifecycle import lifecycle_backfill
from dimweave.sources.workspace import materialize
from dimweave.sources.periods import read_period, run_resumable_backfill, write_periods
from dimweave.sources.tables import SCHEMAS, read_table

USER_BROWSER = ["user_id", "browser_type"]
SNAPSHOT_DAY = datetime.date(2023, 1, 10)


# ---------------------------------------------------------------- inputs


def events(spark: SparkSession, root: str) -> DataFrame:
    """The request log, read with its declared schema."""
    return read_table(spark, root, "web_events")


def devices(spark: SparkSession, root: str) -> DataFrame:
    """The device registrations, read with their declared schema."""
    return read_table(spark, root, "devices")


def split_event_times(events_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with their ``day``, invalid rows with a ``reason``)."""
    valid = events_df.where(event_time_valid("event_time")).withColumn("day", event_day("event_time"))
    bad = events_df.where(~event_time_valid("event_time")).withColumn(
        "reason", event_time_problem("event_time")
    )
    return valid, bad


def valid_events(events_df: DataFrame) -> DataFrame:
    """Requests with a valid event_time, with their ``day``."""
    return split_event_times(events_df)[0]


def events_of_day(events_df: DataFrame, day: datetime.date) -> DataFrame:
    """Valid events of one day; the text prefix filter reaches the Parquet scan."""
    prefix = day.isoformat()
    return valid_events(events_df.where(F.col("event_time").startswith(prefix))).where(
        F.col("day") == F.lit(day)
    )


def last_event_day(valid: DataFrame):
    """Latest valid event day as a scalar column."""
    return valid.select(F.max("day")).scalar()


def browsers(devices_df: DataFrame) -> DataFrame:
    """Distinct (device_id, browser_type) registrations with a known browser."""
    return devices_df.where(F.col("browser_type").isNotNull()).select("device_id", "browser_type").distinct()


def user_browser_days(valid: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Distinct (user_id text, browser_type, day) of counting events.

    Events are first reduced to distinct (user, device, day) -- a map-side
    de-duplication that collapses resends and a heavy crawler's many rows --
    and only then joined to the (size-checked) browser lookup.
    """
    ev = (
        valid.where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
        .select("user_id", "device_id", "day")
        .distinct()
    )
    j = ev.join(browsers(devices_df), "device_id", "inner")
    return j.select(decimal_text("user_id").alias("user_id"), "browser_type", "day").distinct()


def host_days(valid: DataFrame) -> DataFrame:
    """Distinct (host, day) of valid requests with a host; hosts compared as stored."""
    return daily_activity(valid, ["host"], "day")


# ---------------------------------------------------------------- queries


def web_events_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose event_time is missing or malformed, with the reason."""
    return split_event_times(events(spark, root))[1]


def web_events_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Every request with a valid event_time, with that time as a timestamp and its day."""
    valid = valid_events(events(spark, root))
    time = F.col("event_time").try_cast("timestamp_ntz")
    return valid.select(*valid.drop("day").columns, time.alias("event_timestamp"), "day")


def date_spine_days(spark: SparkSession, root: str) -> DataFrame:
    """Days from the day before the first valid event day through the last."""
    return date_spine(valid_events(events(spark, root)), "day", "day")


def user_browser_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct days on which each user was active with each browser."""
    return user_browser_days(valid_events(events(spark, root)), devices(spark, root))


def host_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct days on which each host received valid requests."""
    return host_days(valid_events(events(spark, root)))


def user_devices_cumulated(spark: SparkSession, root: str) -> DataFrame:
    """Daily date lists per user and browser through the day after the last event day."""
    valid = valid_events(events(spark, root))
    through = F.date_add(last_event_day(valid), 1)
    act = user_browser_days(valid, devices(spark, root))
    snap = datelist_backfill(act, USER_BROWSER, through, list_name="device_activity_datelist")
    return snap.select("user_id", "device_activity_datelist", "today_date", "browser_type")


def hosts_cumulated(spark: SparkSession, root: str) -> DataFrame:
    """Daily date lists per host through the day after the last event day."""
    valid = valid_events(events(spark, root))
    through = F.date_add(last_event_day(valid), 1)
    snap = datelist_backfill(host_days(valid), ["host"], through, list_name="host_activity_datelist")
    return snap.select("host", "host_activity_datelist", "today_date")


def _snapshot_exists(valid: DataFrame, day: datetime.date):
    """True when ``day`` is within the daily snapshots (at most the day after the last event day)."""
    return F.lit(day) <= F.date_add(last_event_day(valid), 1)


def user_devices_cumulated_step(spark: SparkSession, root: str, day: datetime.date = SNAPSHOT_DAY) -> DataFrame:
    """The snapshot of ``day`` from the snapshot of the day before and ``day``'s events."""
    ev, dev = events(spark, root), devices(spark, root)
    before = day - datetime.timedelta(days=1)
    valid = valid_events(ev)
    prev = datelist_as_of(
        user_browser_days(valid, dev), USER_BROWSER, before, list_name="device_activity_datelist"
    ).where(_snapshot_exists(valid, before))
    today = user_browser_days(events_of_day(ev, day), dev)
    out = datelist_step(prev, today, USER_BROWSER, day, list_name="device_activity_datelist")
    return out.select("user_id", "device_activity_datelist", "today_date", "browser_type")


def hosts_cumulated_step(spark: SparkSession, root: str, day: datetime.date = SNAPSHOT_DAY) -> DataFrame:
    """The host lists of ``day`` from the lists of the day before and ``day``'s requests."""
    ev = events(spark, root)
    before = day - datetime.timedelta(days=1)
    valid = valid_events(ev)
    prev = datelist_as_of(host_days(valid), ["host"], before, list_name="host_activity_datelist").where(
        _snapshot_exists(valid, before)
    )
    today = host_days(events_of_day(ev, day))
    out = datelist_step(prev, today, ["host"], day, list_name="host_activity_datelist")
    return out.select("host", "host_activity_datelist", "today_date")


def datelist_int(spark: SparkSession, root: str, day: datetime.date = SNAPSHOT_DAY) -> DataFrame:
    """Activity bitmask of each user-browser date list as of ``day``."""
    valid = valid_events(events(spark, root))
    act = user_browser_days(valid, devices(spark, root))
    snap = datelist_as_of(act, USER_BROWSER, day, list_name="device_activity_datelist").where(
        _snapshot_exists(valid, day)
    )
    return datelist_bitmask(snap, "device_activity_datelist").select(
        "user_id",
        "browser_type",
        "today_date",
        "device_activity_datelist",
        "datelist_int_binary",
        "cnt_active_dates",
        "datelist_int",
    )


def host_datelist_int(spark: SparkSession, root: str, day: datetime.date = SNAPSHOT_DAY) -> DataFrame:
    """Activity bitmask of each host's date list as of ``day``."""
    valid = valid_events(events(spark, root))
    snap = datelist_as_of(host_days(valid), ["host"], day, list_name="host_activity_datelist").where(
        _snapshot_exists(valid, day)
    )
    return datelist_bitmask(snap, "host_activity_datelist").select(
        "host", "today_date", "host_activity_datelist", "datelist_int_binary", "cnt_active_dates", "datelist_int"
    )


def devices_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Device ids registered more than once, with their distinct browsers."""
    return (
        devices(spark, root)
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array_sort(F.collect_set("browser_type")).alias("browser_types"),
        )
        .where(F.col("row_count") >= 2)
    )


def web_events_orphan_devices(spark: SparkSession, root: str) -> DataFrame:
    """Device ids used by requests that no registration has, with their request count."""
    used = (
        events(spark, root)
        .where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    known = devices(spark, root).select("device_id").distinct()
    return used.join(known, "device_id", "left_anti")


def web_events_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct request row once: resends and other exact repeats removed."""
    return distinct_log_rows(events(spark, root))


def daily_active_users_by_browser(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active users per day and browser."""
    days = user_browser_daily_activity(spark, root)
    return days.groupBy("day", "browser_type").agg(F.count(F.lit(1)).alias("active_users"))


def user_lifecycle_states(spark: SparkSession, root: str) -> DataFrame:
    """Day-by-day lifecycle state of every user through the day after the last event day."""
    valid = valid_events(events(spark, root))
    through = F.date_add(last_event_day(valid), 1)
    act = valid.where(F.col("user_id").isNotNull()).select(decimal_text("user_id").alias("user_id"), "day")
    out = lifecycle_backfill(
        act,
        ["user_id"],
        "day",
        through=through,
        first_name="first_active_day",
        last_name="last_active_day",
        state_name="state",
        out_period="today_date",
    )
    return out


def distinct_estimate(c, lg_k: int):
    """HyperLogLog estimate of distinct values (DataSketches, ``2 ** lg_k`` buckets).

    The sketch keeps small groups as an exact list of hash coupons and turns
    into registers only as it grows, so tiny groups are not hurt by register
    collisions; relative standard error beyond that is about
    ``1.04 / sqrt(2 ** lg_k)``.  Sketches merge map-side before the shuffle.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def host_daily_distinct_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per host and day (about 1.6% relative error)."""
    valid = valid_events(events(spark, root))
    return (
        valid.where(F.col("host").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("host", "day")
        .agg(distinct_estimate(decimal_text("user_id"), 12).alias("approx_users"))
    )


def browser_distinct_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per browser over all days (about 0.8% relative error)."""
    valid = valid_events(events(spark, root))
    ev = (
        valid.where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
        .select("user_id", "device_id")
        .distinct()
    )
    j = ev.join(browsers(devices(spark, root)), "device_id", "inner")
    return j.groupBy("browser_type").agg(distinct_estimate(decimal_text("user_id"), 14).alias("approx_users"))


def host_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Hosts whose spellings differ only in ASCII letter case or one trailing dot."""
    per_host = (
        events(spark, root)
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    lowered = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    canonical = F.when(lowered.endswith("."), lowered.substr(F.lit(1), F.length(lowered) - 1)).otherwise(lowered)
    return (
        per_host.withColumn("canonical_host", canonical)
        .groupBy("canonical_host")
        .agg(F.array_sort(F.collect_list("host")).alias("spellings"), F.sum("_n").alias("events"))
        .where(F.size("spellings") >= 2)
    )


# ------------------------------------------------------------- table jobs


def store_event_times(spark: SparkSession, root: str, out: str) -> tuple[str, str]:
    """Write the quarantined rows, and the valid rows partitioned by day; returns both paths.

    Late rows go to their own day.  A day stored again replaces only itself.
    """
    bad, good = f"{out}/web_events_quarantine", f"{out}/web_events_valid"
    web_events_quarantine(spark, root).write.mode("overwrite").parquet(bad)
    write_periods(web_events_by_day(spark, root), good, "day")
    return bad, good


def event_days(spark: SparkSession, stored: str, day: datetime.date) -> DataFrame:
    """One day of the valid rows that ``store_event_times`` wrote; only its folder is read."""
    schema = f"{SCHEMAS['web_events']}, event_timestamp timestamp_ntz, day date"
    return spark.read.schema(schema).parquet(stored).where(F.col("day") == F.lit(day))


def _write_datelists(spark, valid, act, keys, list_name, cols, path, chunk, since) -> list:
    lo, hi = valid.agg(F.min("day"), F.max("day")).first()
    if lo is None:
        return []
    through = hi + datetime.timedelta(days=1)
    days = [lo + datetime.timedelta(days=i) for i in range((through - lo).days + 1)]
    act = materialize(act, "active-days")  # every chunk reads it

    def build(first, last):
        return datelist_backfill(act, keys, through, list_name=list_name, first=first, last=last).select(*cols)

    return run_resumable_backfill(spark, build, days, path, "today_date", chunk, since=since)


USER_DEVICE_COLUMNS = ["user_id", "device_activity_datelist", "today_date", "browser_type"]
HOST_COLUMNS = ["host", "host_activity_datelist", "today_date"]


def write_user_devices(spark: SparkSession, root: str, path: str, chunk: int = 8, since=None) -> list:
    """Write user_devices_cumulated partitioned by today_date, resumably; returns the
    days written by this call."""
    valid = valid_events(events(spark, root))
    act = user_browser_days(valid, devices(spark, root))
    return _write_datelists(
        spark, valid, act, USER_BROWSER, "device_activity_datelist", USER_DEVICE_COLUMNS, path, chunk, since
    )


def write_hosts(spark: SparkSession, root: str, path: str, chunk: int = 8, since=None) -> list:
    """Write hosts_cumulated partitioned by today_date, resumably."""
    return store_datelists(spark, valid_events(events(spark, root)), path, chunk, since)


def store_datelists(spark: SparkSession, valid: DataFrame, path: str, chunk: int, since=None) -> list:
    """Write the host date lists of these requests' hosts and days, resumably; see ``run_resumable_backfill``."""
    return _write_datelists(spark, valid, host_days(valid), ["host"], "host_activity_datelist", HOST_COLUMNS, path, chunk, since)


def _todays_events(spark: SparkSession, root: str, day: datetime.date, stored: str | None) -> DataFrame:
    return event_days(spark, stored, day) if stored else events_of_day(events(spark, root), day)


def advance_user_devices(
    spark: SparkSession, root: str, path: str, day: datetime.date, stored_events: str | None = None
) -> DataFrame:
    """Read the day-before folder and ``day``'s events; replace the ``day`` folder.

    With ``stored_events``, the path of the valid rows by day, only the day's folder of them is read."""
    prev = read_period(spark, path, "today_date", day - datetime.timedelta(days=1))
    today = user_browser_days(_todays_events(spark, root, day, stored_events), devices(spark, root))
    out = datelist_step(prev, today, USER_BROWSER, day, list_name="device_activity_datelist")
    write_periods(out.select(*USER_DEVICE_COLUMNS), path, "today_date")
    return read_period(spark, path, "today_date", day)


def advance_hosts(
    spark: SparkSession, root: str, path: str, day: datetime.date, stored_events: str | None = None
) -> DataFrame:
    """Read the day-before folder and ``day``'s requests; replace the ``day`` folder.

    With ``stored_events``, the path of the valid rows by day, only the day's folder of them is read."""
    prev = read_period(spark, path, "today_date", day - datetime.timedelta(days=1))
    today = host_days(_todays_events(spark, root, day, stored_events))
    out = datelist_step(prev, today, ["host"], day, list_name="host_activity_datelist")
    write_periods(out.select(*HOST_COLUMNS), path, "today_date")
    return read_period(spark, path, "today_date", day)


def browser_active_users(spark: SparkSession, root: str, day: datetime.date = SNAPSHOT_DAY) -> DataFrame:
    """Per browser: users active on ``day``, in the 7 days and in the 28 days ending on it.

    Read off each user-browser bitmask with one bit mask per window, the way
    such masks are meant to be used: no date arithmetic per active day.
    """
    masks = datelist_int(spark, root, day)
    return masks.groupBy("browser_type", "today_date").agg(
        F.count(F.when(active_within(F.col("datelist_int"), 1), 1)).alias("daily_active"),
        F.count(F.when(active_within(F.col("datelist_int"), 7), 1)).alias("weekly_active"),
        F.count(F.when(active_within(F.col("datelist_int"), 28), 1)).alias("monthly_active"),
    )


def _weekly(retention: DataFrame, noun: str) -> DataFrame:
    return retention.select(
        F.col("cohort").alias("cohort_week"),
        F.col("offset").alias("week_offset"),
        F.col("size").alias(f"cohort_{noun}"),
        F.col("active").alias(f"active_{noun}"),
        F.col("share").alias("retention"),
    )


def host_weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts of hosts by the (Monday-starting) week of their first active day:
    for each later week, how many of the cohort's hosts were active and what share."""
    days = host_days(valid_events(events(spark, root)))
    return _weekly(cohort_retention(days, ["host"], "day", "week"), "hosts")


def user_browser_weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """The same weekly cohorts for user-browser keys, from their distinct active days."""
    act = user_browser_days(valid_events(events(spark, root)), devices(spark, root))
    return _weekly(cohort_retention(act, USER_BROWSER, "day", "week"), "keys")
