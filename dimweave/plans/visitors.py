"""Who visits the sites: active users over any days, logged-out requests, ways to the checkout, shared users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimweave.functions.ids import decimal_text
from dimweave.plans.web import browsers, devices, events, last_event_day, valid_events
from dimweave.sources.periods import write_periods
from dimweave.sources.workspace import run_folder

HOST_USERS = "host string, user_id decimal(20,0), day date"
#: The pages that a purchase passes through, in order.
CHECKOUT_PATH = ("/search", "/cart", "/checkout")


def _timed(spark: SparkSession, root: str) -> DataFrame:
    """The valid requests with their time as ``at``."""
    return valid_events(events(spark, root)).withColumn("at", F.col("event_time").cast("timestamp_ntz"))


# ------------------------------------------------------------ active users


def store_host_users(requests: DataFrame, path: str) -> None:
    """Store each host's distinct users of each day, by day; days stored again replace only themselves.

    The table answers any range of days exactly.  To take in late events, give
    all requests of the days that they fall on.
    """
    known = requests.where("host is not null and user_id is not null")
    write_periods(known.select("host", "user_id", "day").distinct(), path, "day")


def distinct_users(host_users: DataFrame, first, last) -> DataFrame:
    """The distinct users of each host from day ``first`` through ``last``."""
    return host_users.where(F.col("day").between(first, last)).groupBy("host").agg(F.count_distinct("user_id").alias("users"))


def active_users(host_users: DataFrame, through: Column, ranges: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """For each host and day, the distinct users of the last so many days, from the host's first day ``through`` the last.

    A user counts from an active day until the range has passed, or until the
    next active day, which counts anew.  So each active day adds one user and
    takes one away later, and a running sum over the days of a host does the rest.
    """
    in_order = Window.partitionBy("host", "user_id").orderBy("day")
    days = host_users.withColumn("next", F.lead("day").over(in_order)).withColumn("through", through)
    change = lambda day, signs: F.struct(day.alias("day"), *[F.lit(n).alias(f"users_{r}") for r, n in zip(ranges, signs, strict=True)])
    leaves = lambda r: F.least(F.coalesce("next", F.date_add("day", r)), F.date_add("day", r))
    starts = change(F.col("day"), [1] * len(ranges))
    ends = [change(leaves(r), [-int(r == other) for other in ranges]) for r in ranges]
    names = [f"users_{r}" for r in ranges]
    changes = days.select("host", "through", F.inline(F.array(starts, *ends))).where("day <= through")
    daily = changes.groupBy("host", "day").agg(F.first("through").alias("through"), *[F.sum(n).alias(n) for n in names])
    by_day = Window.partitionBy("host").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "through")
    running = daily.select("host", "day", until.alias("until"), *[F.sum(n).over(by_day).alias(n) for n in names])
    return running.select("host", F.explode(F.sequence("day", "until")).alias("day"), *names)


def host_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact daily, weekly and monthly active users of each host, from the stored users of each day."""
    valid = valid_events(events(spark, root))
    path = run_folder(spark, "host-users")
    store_host_users(valid, path)
    found = active_users(spark.read.schema(HOST_USERS).parquet(path), last_event_day(valid))
    days = lambda n: F.col(f"users_{n}").cast("bigint")
    return found.select("host", "day", days(1).alias("users_1_day"), days(7).alias("users_7_days"), days(28).alias("users_28_days"))


# ------------------------------------------------------ logged-out requests


def logged_out_requests_attributed(spark: SparkSession, root: str) -> DataFrame:
    """Each logged-out request with the user last seen on its device, of several at one moment the smallest id.

    A device's requests are searched day by day, and each day takes over the
    last sighting of the days before, so that a busy device is no single sort.
    """
    rows = _timed(spark, root).where("device_id is not null")
    sighting = F.when(F.col("user_id").isNotNull(), F.struct("at", (-F.col("user_id")).alias("user")))
    # rows at the same moment count, whatever their order
    so_far = Window.partitionBy("device_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("seen", F.max(sighting).over(so_far)).where("user_id is null")
    last = rows.where("user_id is not null").groupBy("device_id", "day").agg(F.max(sighting).alias("last"))
    missing = found.where("seen is null").select("device_id", "day").distinct()
    days = last.unionByName(missing, allowMissingColumns=True).groupBy("device_id", "day").agg(F.max("last").alias("last"))
    before = Window.partitionBy("device_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("device_id", "day", F.max("last").over(before).alias("earlier"))
    seen = F.coalesce("seen", "earlier")
    return found.join(earlier, ["device_id", "day"], "left").select(
        "url",
        "host",
        "device_id",
        F.col("at").alias("event_timestamp"),
        decimal_text(-seen["user"]).alias("attributed_user_id"),
        seen["at"].alias("last_seen"),
    )


# ------------------------------------------------------ ways to the checkout


def _walk(steps: Column, so_far: Column) -> Column:
    """Where a path stands after the ``steps`` of one moment: the next page of the path is one step, at most one a moment."""
    on = F.get(steps, so_far["stage"])
    done = on & (so_far["stage"] == len(CHECKOUT_PATH) - 1)
    return F.struct(
        F.when(done, 0).otherwise(so_far["stage"] + on.cast("int")).alias("stage"),
        (so_far["paths"] + done.cast("bigint")).alias("paths"),
    )


def user_checkout_paths(spark: SparkSession, root: str) -> DataFrame:
    """How far each user who searched got towards the checkout, and how often.

    Paths follow one another, so the earliest next page is always the best.
    An hour's requests lead from each stage of a path to another; these hours
    are worked out apart and then joined, so no user's log is one row.
    """
    stages = range(len(CHECKOUT_PATH))
    page = F.regexp_extract("url", r"^[^?#]*", 0)
    rows = _timed(spark, root).where("user_id is not null").select("user_id", "at", page.alias("page")).where(F.col("page").isin(*CHECKOUT_PATH))
    moments = rows.groupBy("user_id", "at").agg(F.array(*[F.max(F.col("page") == p) for p in CHECKOUT_PATH]).alias("steps"))
    listed = F.sort_array(F.collect_list(F.struct("at", "steps")))
    hours = moments.groupBy("user_id", F.date_trunc("hour", "at").alias("hour")).agg(listed.alias("moments"))

    def through(stage: int) -> Column:
        start = F.struct(F.lit(stage).alias("stage"), F.lit(0).cast("bigint").alias("paths"), F.lit(None).cast("timestamp_ntz").alias("first"))

        def step(so_far: Column, moment: Column) -> Column:
            now = _walk(moment["steps"], so_far)
            first = F.coalesce(so_far["first"], F.when(now["paths"] > 0, moment["at"]))
            return F.struct(now["stage"].alias("stage"), now["paths"].alias("paths"), first.alias("first"))

        return F.aggregate("moments", start, step)

    led = hours.select("user_id", "hour", F.array(*[through(s) for s in stages]).alias("from"), F.exists("moments", lambda m: m["steps"][0]).alias("searched"))
    start = F.struct(F.lit(0).alias("stage"), F.lit(0).cast("bigint").alias("paths"), F.lit(None).cast("timestamp_ntz").alias("first"))

    def join(so_far: Column, hour: Column) -> Column:
        own = F.get(hour["from"], so_far["stage"])
        return F.struct(
            own["stage"].alias("stage"), (so_far["paths"] + own["paths"]).alias("paths"), F.coalesce(so_far["first"], own["first"]).alias("first")
        )

    users = led.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("hour", "from"))).alias("hours"), F.max("searched").alias("searched"))
    ended = users.where("searched").select("user_id", F.aggregate("hours", start, join).alias("end"))
    furthest = F.when(F.col("end.paths") > 0, CHECKOUT_PATH[2]).when(F.col("end.stage") == 2, CHECKOUT_PATH[1]).otherwise(CHECKOUT_PATH[0])
    return ended.select(
        decimal_text("user_id").alias("user_id"),
        furthest.alias("furthest_page"),
        F.col("end.paths").alias("completed_paths"),
        F.col("end.first").alias("first_completed"),
    )


# --------------------------------------------------------------- shared users


def browser_user_overlap_approx(spark: SparkSession, root: str, lg_k: int = 16) -> DataFrame:
    """Estimated users that each two browsers have in common, and those of either, from one sketch a browser.

    A sketch keeps the ``2 ** lg_k`` smallest hashes of a browser's users, so
    sketches can be joined and intersected; errors are about half a percent of
    the users of either.
    """
    known = valid_events(events(spark, root)).where("user_id is not null and device_id is not null").select("user_id", "device_id").distinct()
    users = known.join(browsers(devices(spark, root)), "device_id")
    sketches = users.groupBy("browser_type").agg(F.theta_sketch_agg(decimal_text("user_id"), lg_k).alias("sketch"))
    side = lambda x: sketches.select(F.col("browser_type").alias(f"browser_{x}"), F.col("sketch").alias(x))
    both = side("a").join(side("b"), F.col("browser_a") < F.col("browser_b"))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return both.select(
        "browser_a", "browser_b", size(F.theta_union("a", "b", lg_k)).alias("users_either"), size(F.theta_intersection("a", "b")).alias("users_both")
    )
