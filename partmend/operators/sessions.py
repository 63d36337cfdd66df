"""How many sessions are open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmend.operators.running import in_parts, running_total


def peak_sessions_by_server(readings: DataFrame) -> DataFrame:
    """Per access server: its sessions, the most that were open in one second, and the first such second.

    A session is open from its first to its last packet, both seconds included.
    Sessions that open or close in the same second are counted before they are
    put in order.  Every server's openings and closings cancel out, so one
    running total over all servers holds for each, however busy it is.
    """
    sessions = readings.groupBy("nas_ip", "acct_session_id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    # Sessions that end in a second still count in it.
    changes = F.expr("explode(array(struct(first AS second, 1 AS change), struct(last AS second, -1 AS change)))")
    seconds = (
        sessions.select("nas_ip", changes.alias("c"))
        .select("nas_ip", "c.second", (F.col("c.change") < 0).alias("closing"), "c.change")
        .groupBy("nas_ip", "second", "closing")
        .agg(F.sum("change").alias("change"))
    )
    order = ["nas_ip", "second", "closing"]
    return (
        running_total(in_parts(seconds, order), order, F.col("change"), "open")
        .where(~F.col("closing"))
        .groupBy("nas_ip")
        .agg(F.sum("change").alias("sessions"), F.max("open").alias("peak"), F.min_by("second", F.struct(-F.col("open"), "second")).alias("peak_at"))
    )
