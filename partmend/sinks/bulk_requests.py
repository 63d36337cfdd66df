"""Index actions packed into bulk requests of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmend.operators.documents import action_json, source_json
from partmend.operators.running import in_parts, running_total
from partmend.schemas import DEFAULT_INDEX
from partmend.workspace import new_dir, written

REQUEST_BYTES = 100_000
# Requests' worth of actions that one packing step takes.
_SPAN = 64


def pack_bulk_requests(parsed: DataFrame, limit: int = REQUEST_BYTES, index: str = DEFAULT_INDEX) -> DataFrame:
    """One row per usable row of `parsed`, in order of seq: request, seq, id and lines.

    No request is larger than `limit` bytes unless it holds a single action, and
    two in a row never fit into one.  A running total of sizes cuts the actions
    into spans of 64 times the limit, which are packed independently.  Where the
    last request of a span and the first one of the next fit together, they
    become one.  A span of one small request follows an action larger than a
    span, or is the last, so a request never grows on both sides.
    """
    lines = F.concat(action_json(index), F.lit("\n"), source_json(), F.lit("\n"))
    actions = in_parts(parsed.where("usable").select("seq", "id", lines.alias("lines")).withColumn("size", F.octet_length("lines").cast("long")), ["seq"])
    placed = running_total(actions, ["seq"], F.col("size"), "upto")
    span = F.floor((F.col("upto") - F.col("size")) / F.lit(_SPAN * limit))
    # A span's actions start within 64 times the limit, so their number is bounded.
    packed = f"""aggregate(array_sort(actions), cast(array() AS array<struct<seq:bigint,size:bigint>>),
        (done, a) -> if(size(done) > 0 AND element_at(done, -1).size + a.size <= {limit},
            concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).seq AS seq, element_at(done, -1).size + a.size AS size))),
            array_append(done, struct(a.seq AS seq, a.size AS size))))"""
    spans = written(
        placed.groupBy(span.alias("span")).agg(F.collect_list(F.struct("seq", "size")).alias("actions")).select("span", F.expr(packed).alias("requests")),
        new_dir(parsed.sparkSession, "request-spans"),
    )
    before = spans.select((F.col("span") + 1).alias("span"), F.element_at("requests", -1)["size"].alias("room_taken"))
    joins = F.coalesce(F.col("room_taken") + F.col("requests")[0]["size"] <= limit, F.lit(False))
    starts = (
        spans.join(before, "span", "left")
        .select(F.explode(F.when(joins, F.slice("requests", F.lit(2), F.size("requests"))).otherwise(F.col("requests"))).alias("r"))
        .select("r.seq", F.lit(1).alias("starts"))
    )
    marked = actions.join(starts, "seq", "left")
    return running_total(marked, ["seq"], F.coalesce("starts", F.lit(0)), "request").select("request", "seq", "id", "lines")


def write_bulk_requests(packed: DataFrame, path: str) -> None:
    """Write each request as one NDJSON file, in a folder of its own, with its actions in order of seq."""
    (
        packed.repartition("request")
        .sortWithinPartitions("request", "seq")
        .select("request", F.expr("left(lines, length(lines) - 1)").alias("value"))
        .write.partitionBy("request")
        .text(path)
    )
