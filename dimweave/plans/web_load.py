"""One load of all stored web tables: written apart, checked, and published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.operators.checks import check_key
from dimweave.plans.web import USER_BROWSER, store_event_times, write_hosts, write_user_devices
from dimweave.sources.workspace import run_folder

#: The stored tables, and the folder of a load that holds each.
FOLDERS = {
    "web_events_quarantine": "web_events_quarantine",
    "web_events_by_day": "web_events_valid",
    "hosts_cumulated": "hosts_cumulated",
    "user_devices_cumulated": "user_devices_cumulated",
}
DAYS = {"web_events_by_day": "day", "hosts_cumulated": "today_date", "user_devices_cumulated": "today_date"}
KEYS = {"hosts_cumulated": ["host", "today_date"], "user_devices_cumulated": [*USER_BROWSER, "today_date"]}


def _stored(spark: SparkSession, load: str, table: str, columns: str) -> DataFrame:
    """Some columns of a stored table, which may hold no row and so no file."""
    return spark.read.schema(columns).parquet(f"{load}/{FOLDERS[table]}")


def load_web_tables(spark: SparkSession, root: str, published: str) -> str:
    """Write the four tables to a new folder, check them, and name that folder in the list at ``published``.

    The list grows by one row in a single commit, so readers see either all
    new tables or all former ones.  A failed check raises an error and
    publishes nothing.
    """
    load = run_folder(spark, "web-tables")
    store_event_times(spark, root, load)
    writers = {"hosts_cumulated": write_hosts, "user_devices_cumulated": write_user_devices}
    for table, write in writers.items():
        if write(spark, root, f"{load}/{table}", 32):
            fields = ", ".join(f"{k} {'date' if k == 'today_date' else 'string'}" for k in KEYS[table])
            bad = check_key(_stored(spark, load, table, fields), KEYS[table]).first()
            if bad:
                raise ValueError(f"{table} has a null or repeated key: {bad.asDict()}")
    spark.range(1).select(F.lit(load).alias("load"), F.current_timestamp().alias("at")).coalesce(1).write.mode("append").parquet(published)
    return load


def published_load(spark: SparkSession, published: str) -> str:
    """The folder of the tables published last."""
    return spark.read.parquet(published).agg(F.max_by("load", "at")).first()[0]


def stored_rows(spark: SparkSession, load: str) -> DataFrame:
    """The rows of each table of a load by day; the quarantined rows have no day."""
    none = F.lit(None).cast("date").alias("day")
    bad = _stored(spark, load, "web_events_quarantine", "reason string").agg(F.count("*").alias("rows"))
    report = bad.select(F.lit("web_events_quarantine").alias("table_name"), none, "rows")
    for table, day in DAYS.items():
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{load}/{FOLDERS[table]}")
        if hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop):
            rows = _stored(spark, load, table, f"{day} date").groupBy(F.col(day).alias("day")).agg(F.count("*").alias("rows"))
            report = report.union(rows.select(F.lit(table), "day", "rows"))
    return report


def web_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """Load and publish the web tables, and report the rows stored by table and day."""
    published = run_folder(spark, "web-tables-published")
    load_web_tables(spark, root, published)
    return stored_rows(spark, published_load(spark, published))
