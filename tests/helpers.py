"""Small builders for test rows."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager

from partmend.schemas import READINGS_SCHEMA


def reading(**values):
    """A readings row as a tuple in schema order, unspecified columns defaulted."""
    base = {
        "acct_session_id": "S1",
        "device_id": "D1",
        "session": None,
        "user_name": "u@realm",
        "acct_status_type": "Interim-Update",
        "timestamp": 1737936000,
        "session_time": 10,
        "input_octets": 1,
        "output_octets": 2,
        "input_counter": 0,
        "output_counter": 0,
        "nas_ip": "10.0.0.1",
        "framed_ip": None,
        "terminate_cause": None,
        "partition": "20250127",
    }
    base.update(values)
    return tuple(base[f.name] for f in READINGS_SCHEMA.fields)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)


@contextmanager
def small_partitions_split(spark):
    """Settings under which joins shuffle and adaptive execution splits even small hot keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def final_plan(df):
    """The physical plan that adaptive execution ended with."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _frozen(value):
    if isinstance(value, (list, tuple)):
        return tuple(_frozen(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _frozen(v)) for k, v in value.items()))
    return value


def bag(rows):
    """Rows (or plain values) as a multiset of hashable tuples."""
    return Counter(_frozen(r) for r in rows)
