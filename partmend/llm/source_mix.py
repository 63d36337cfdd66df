"""Mix documents so that each source contributes a target number of words.

Sources get targets by weight, none above ``MAX_COPIES`` times its own size.
Within a source, every document gets a rate: the expected number of times it
enters the mix.  The rates are those closest to "each document once" in
relative entropy that meet the source's word target.  Their form is
``exp(lambda * tilt)``, capped at ``MAX_COPIES``, where the tilt grows slowly
with the document's length (``LENGTH_TILT``: 0 treats all lengths alike, 1
lets one long document weigh as much as all its words).  Newton steps on the
convex dual find one lambda per source.

The dual only needs counts and words per source and length class.  These are
aggregated in one pass, so sources are solved in parallel and a source with a
third of all documents is no larger than any other.  Rates then become whole
copies, from the longest class down, and each class hands its rounding error
on to the next shorter one.  Which documents of a class get the extra copy
depends only on a hash of doc_id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partmend.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = 3
MAX_COPIES = 3
LENGTH_TILT = 0.1
NEWTON_STEPS = 40
BROADCAST_ROWS = 100_000

# Lengths below 128 words are classes of their own; above, each doubling has 64 classes.
_CLASS = (
    "if(words < 128, words, 128 + (length(bin(words)) - 8) * 64 "
    "+ shiftright(words, length(bin(words)) - 7) - 64)"
)


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as `doc`, with its words, source key, length class and draw, apart from its own columns."""
    return docs.select(
        F.struct("*").alias("doc"),
        word_count(docs["text"]).alias("words"),
        F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit("")).alias("key"),
        F.xxhash64(docs["doc_id"].cast("long")).alias("draw"),
    ).withColumn("class", F.expr(_CLASS).cast("long"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Word target of each source from rows (key, source_size); key "" is the null source.

    Sources weigh 1, 2, 3 and again in code point order, null last.  They share
    the total by weight; a source at its cap stops, and the rest share what is
    left.  The result has one row per source, so the windows over all of them
    are small.
    """
    by_name = Window.orderBy(F.col("key") == "", "key")
    full_first = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    everything = Window.partitionBy()
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % WEIGHTS + 1)
        .withColumn("cap", F.col("source_size") * MAX_COPIES)
        .withColumn("level", left / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("key", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target"))
    )


def copy_plan(keyed: DataFrame) -> DataFrame:
    """Per source and length class: copies for all its documents, and the last draw that gets one more."""
    classes = stored(
        keyed.groupBy("key", "class").agg(F.count("*").alias("docs"), F.sum("words").alias("words")), "mix-classes"
    )
    targets = source_targets(classes.groupBy("key").agg(F.sum("words").alias("source_size")))
    tilt = f"pow(greatest(words / docs, 1D), {LENGTH_TILT}D)"
    listed = classes.withColumn("tilt", F.expr(tilt)).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("class")).alias("order"), "class", "docs", "words", "tilt"))).alias("c")
    )
    rate = f"least({MAX_COPIES}D, exp(least(lambda * x.tilt, 2D)))"
    taken = f"aggregate(c, 0D, (s, x) -> s + x.words * {rate})"
    slope = f"aggregate(c, 0D, (s, x) -> s + if(lambda * x.tilt < ln({MAX_COPIES}D), x.words * x.tilt * {rate}, 0D))"
    step = (
        f"greatest(-40D, least(ln({MAX_COPIES}D), "
        f"lambda + ln(target / {taken}) * {taken} / greatest({slope}, 1e-9D * target)))"
    )
    solved = (
        listed.join(targets, "key")
        .withColumn(
            "lambda",
            F.expr(f"if(target > 0, aggregate(sequence(1, {NEWTON_STEPS}), 0D, (lambda, i) -> {step}), 0D)"),
        )
        .withColumn("missing", F.expr(f"target - {taken}"))
    )
    # Whole copies k of a class: what its rate and the carried error ask for, at most one above the rate's floor.
    want = f"(x.words * {rate} + s.carry)"
    most = f"x.docs * least({MAX_COPIES}L, cast(floor({rate} + 1e-9D) AS bigint) + 1)"
    copies = f"if(x.words = 0, x.docs, greatest(0L, least({most}, cast(round({want} * x.docs / x.words) AS bigint))))"
    carry = f"if(x.words = 0, s.carry, {want} - {copies} * x.words / x.docs)"
    fold = (
        "aggregate(c, named_struct('carry', missing, 'copies', cast(array() AS array<bigint>)), "
        f"(s, x) -> named_struct('carry', cast({carry} AS double), 'copies', array_append(s.copies, {copies})), "
        "s -> s.copies)"
    )
    planned = stored(
        solved.select("key", "source_size", "target", F.explode(F.arrays_zip("c", F.expr(fold).alias("copies"))).alias("z"))
        .select(
            "key", "source_size", "target", "z.c.class",
            F.expr("z.copies div z.c.docs").alias("copies"), F.expr("z.copies % z.c.docs").alias("extra"),
        ),
        "mix-copies",
    )
    # The draw of the document that is number `extra` in its class: first its slot of 1,024, then its place there.
    slot = F.shiftright("draw", 54)
    by_slot = Window.partitionBy("key", "class").orderBy("slot")
    slots = (
        keyed.groupBy("key", "class", slot.alias("slot")).agg(F.count("*").alias("n"))
        .withColumn("upto", F.sum("n").over(by_slot))
        .join(planned.where("extra > 0").select("key", "class", "extra"), ["key", "class"])
        .where("upto >= extra AND upto - n < extra")
        .select("key", "class", "slot", (F.col("extra") - F.col("upto") + F.col("n")).alias("place"))
    )
    in_slot = Window.partitionBy("key", "class", "slot").orderBy("draw")
    cuts = (
        keyed.select("key", "class", "draw", slot.alias("slot")).join(slots, ["key", "class", "slot"])
        .withColumn("nth", F.row_number().over(in_slot)).where("nth = place")
        .select("key", "class", F.col("draw").alias("last_draw"))
    )
    return stored(planned.join(cuts, ["key", "class"], "left"), "mix-plan")


def _with_copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Attach each document's plan row and its number of copies."""
    small = plan.count() <= BROADCAST_ROWS
    extra = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return keyed.join(F.broadcast(plan) if small else plan, ["key", "class"]).withColumn("copies", F.col("copies") + extra)


def mix_report(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, size, source_size, target, taken and copies.

    `taken` counts the words the mix takes from the document, repeats included.
    A document without words is taken once and adds nothing.
    """
    keyed = stored(_keyed(docs.select("doc_id", "text", "source")).select("doc.doc_id", "key", "class", "draw", "words"), "mix")
    return _with_copies(keyed, copy_plan(keyed)).select(
        "doc_id",
        F.col("words").alias("size"),
        "source_size",
        "target",
        (F.col("words") * F.col("copies")).alias("taken"),
        "copies",
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of `docs`, each as often as its copies say, with unchanged columns."""
    sizes = stored(_keyed(docs.select("doc_id", "text", "source")).drop("doc"), "mix")
    chosen = _with_copies(_keyed(docs), copy_plan(sizes))
    return chosen.select("doc", F.explode(F.expr("array_repeat(0, int(copies))"))).select("doc.*")
