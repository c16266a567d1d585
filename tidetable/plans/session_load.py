"""How many viewing sessions are open at the same time.

Sessions become openings and closings, counted per instant. Their running
totals are taken within minutes, then over the minutes of a day, then over
days, each from totals of the step before. So no task orders more than a
minute's instants, a day's minutes or one row for each day, and a session
that lasts for months costs two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidetable.functions.isotime import utc_day
from tidetable.operators.ordered import time_bucket
from tidetable.plans.history_jobs import session_summary


def open_sessions(sessions: DataFrame) -> DataFrame:
    """Per UTC day, the sessions open at any instant of it, the most open at
    one instant and the earliest such instant.

    ``sessions`` has ``started`` and ``ended``, both included. Rows without
    ``started`` are left out. A day on which nothing is open has no row.
    """
    one, none = F.lit(1), F.lit(0)
    opens = sessions.where("started is not null").select(F.col("started").alias("at"), one.alias("opens"), none.alias("closes"))
    closes = sessions.where("started is not null").select(F.col("ended").alias("at"), none.alias("opens"), one.alias("closes"))
    totals = [F.sum("opens").alias("opens"), F.sum("closes").alias("closes")]
    instants = opens.unionByName(closes).groupBy("at").agg(*totals)
    day, minute = utc_day(F.col("at")).alias("day"), time_bucket(F.col("at"), 60).alias("minute")
    instants = instants.select("at", day, minute, "opens", "closes")

    # A session still counts at the instant it closes. Fewest of the negative
    # counts, then the earliest instant: the peak combines before the shuffle.
    within = Window.partitionBy("day", "minute").orderBy("at")
    level = F.sum(F.col("opens") - F.col("closes")).over(within) + F.col("closes")
    peak = F.min(F.struct((-F.col("level")).alias("below"), "at"))
    minutes = instants.withColumn("level", level).groupBy("day", "minute").agg(peak.alias("peak"), *totals)

    def before(window):
        earlier = F.sum(F.col("opens") - F.col("closes")).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(earlier, F.lit(0))

    level = before(Window.partitionBy("day").orderBy("minute")) - F.col("peak.below")
    minutes = minutes.select("day", level.alias("level"), F.col("peak.at").alias("at"), "opens", "closes")
    days = minutes.groupBy("day").agg(peak.alias("peak"), *totals)

    in_order = Window.orderBy("day")
    days = days.withColumn("carried", before(in_order)).withColumn("next", F.lead("day").over(in_order))
    # Days without an opening or closing, while sessions stay open.
    stays = F.col("carried") + F.col("opens") - F.col("closes")
    quiet = F.when((stays > 0) & (F.datediff("next", "day") > 1), F.sequence(F.date_add("day", 1), F.date_sub("next", 1)))
    midnight = F.timestamp_micros(F.unix_date("day").cast("long") * 86_400_000_000)
    rises = F.col("peak.below") < 0
    own = days.select(
        "day",
        (F.col("carried") + F.col("opens")).alias("sessions"),
        (F.col("carried") + F.when(rises, -F.col("peak.below")).otherwise(0)).alias("peak_sessions"),
        F.when(rises, F.col("peak.at")).otherwise(midnight).alias("peak_at"),
    )
    between = days.select(F.explode(quiet).alias("day"), stays.alias("sessions"))
    return own.unionByName(between.select("day", "sessions", F.col("sessions").alias("peak_sessions"), midnight.alias("peak_at")))


def peak_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many client sessions were open and the most at once."""
    return open_sessions(session_summary(spark, tables_dir).select("started", "ended"))
