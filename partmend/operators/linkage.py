"""Linking subscriber logins that share devices (connected components).

Users and devices form a bipartite graph.  Each device is first reduced to a
star around its smallest user, so a device used by many logins contributes
one edge per login instead of one per pair.  Users are numbered in the order of
their names beforehand: numbers are aggregated by hashing, while the minimum of
texts would sort all rows of a task, and the smallest number of a group is its
smallest user.  Whatever is joined is read from a written table, so adaptive
execution can split the rows of a device or group that holds a large part of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmend.llm.tables import connected
from partmend.operators.profiling import normalized_user
from partmend.workspace import bounded, new_dir, written


def user_device_pairs(readings: DataFrame) -> DataFrame:
    """Distinct (user, device_id) pairs with both present; users normalized."""
    return (
        readings.select(normalized_user().alias("user"), "device_id")
        .where(F.col("user").isNotNull() & F.col("device_id").isNotNull())
        .distinct()
    )


def user_hubs(pairs: DataFrame) -> DataFrame:
    """(user, hub) for each of a user's devices, hub being the device's smallest user."""
    hub = written(pairs.groupBy("device_id").agg(F.min("user").alias("hub")), new_dir(pairs.sparkSession, "device-hubs"))
    return pairs.join(bounded(hub, hub.count()), "device_id").select("user", "hub")


def numbered_users(pairs: DataFrame) -> DataFrame:
    """(name, user): every user with a number; numbers ascend with the names in binary order."""
    names = pairs.select(F.col("user").alias("name")).distinct().orderBy("name")
    return written(names.withColumn("user", F.monotonically_increasing_id()), new_dir(pairs.sparkSession, "user-numbers"))


def shared_device_users(readings: DataFrame) -> DataFrame:
    """Per user: group_id (smallest user of its group) and group_size."""
    spark = readings.sparkSession
    pairs = written(user_device_pairs(readings), new_dir(spark, "user-devices"))
    users = numbered_users(pairs)
    n_users = users.count()
    numbered = pairs.withColumnRenamed("user", "name").join(bounded(users, n_users), "name").select("user", "device_id")
    hubs = user_hubs(written(numbered, new_dir(spark, "numbered-devices")))
    linked = connected(hubs.select(F.col("user").alias("a"), F.col("hub").alias("b")))
    labelled = users.join(bounded(linked, n_users), users.user == linked.node, "left").select("name", F.coalesce("label", "user").alias("label"))
    labelled = written(labelled, new_dir(spark, "user-labels"))
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    groups = sizes.join(bounded(users, n_users), sizes.label == users.user).select("label", F.col("name").alias("group_id"), "group_size")
    groups = written(groups, new_dir(spark, "user-groups"))
    return labelled.join(bounded(groups, groups.count()), "label").select(F.col("name").alias("user"), "group_id", "group_size")
