"""A Merkle manifest of a document table, with a proof for every document.

Each row's leaf is a digest of all its columns.  Within a source, leaves
ascend by doc_id, and runs of ``FANOUT`` nodes become one node until one
remains.  These last nodes, in the order of their sources, form the tree above
in the same way.  A proof lists, level by level, the digests beside a node, so
that one document can be checked against the root without reading any other.

How the trees are built:

1. Leaves are sorted into ranges and numbered from the counts of these ranges,
   so a source of any size spreads over many tasks.  Blocks of ``FANOUT ** 3``
   numbered leaves hash their own three lowest levels.
2. Higher levels are a butterfly exchange.  In each round, aligned groups of
   ``FANOUT`` blocks swap the roots that they have reached, and every block of
   a group hashes their common ancestor for itself.  After the last round each
   block holds all digests that the proofs of its leaves need, and nothing has
   to come back down the tree.  Where a subtree is not full, its blocks answer
   for the missing ones in turn.

Digests are lowercase hexadecimal SHA-256, of inputs joined as text.  Rows with
equal doc_id are ordered by their digests.  A null doc_id comes first, and null
is a source of its own, before all others.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partmend.llm.tables import stored

FANOUT = 16
BLOCK = FANOUT**3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value, or a dash for null."""
    values = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _height(leaves: str) -> str:
    """SQL for the number of levels above `leaves` leaves."""
    return "CASE " + " ".join(f"WHEN {leaves} <= {FANOUT**k}L THEN {k}" for k in range(15)) + " END"


def _above(nodes: str) -> str:
    """SQL for the level above an array of nodes."""
    return f"""transform(sequence(0, int((size({nodes}) - 1) div {FANOUT})),
        k -> sha2(array_join(slice({nodes}, k * {FANOUT} + 1, {FANOUT}), ''), 256))"""


def _beside(nodes: str, place: str) -> str:
    """SQL for the digests before and after the node at `place` (an int) in its run."""
    within = f"({place} % {FANOUT})"
    return f"""named_struct(
        'before', array_join(slice({nodes}, {place} - {within} + 1, {within}), ''),
        'after', array_join(slice({nodes}, {place} + 2, {FANOUT - 1} - {within}), ''))"""


def _with_levels(blocks: DataFrame) -> DataFrame:
    """`blocks` with the levels n0 to n3 of nodes above their leaves; a low tree repeats its root."""
    levels = blocks.withColumn("height", F.expr(_height("leaves"))).withColumn("n0", F.col("rows.leaf"))
    for level in (1, 2, 3):
        below = f"n{level - 1}"
        levels = levels.withColumn(f"n{level}", F.expr(f"if(height >= {level}, {_above(below)}, {below})"))
    return levels


def _blocks(leaves: DataFrame) -> DataFrame:
    """Leaves (tree, key, leaf and any others) in numbered blocks: tree, block, leaves (in the tree), rows.

    `tree` becomes a struct, in which null equals null, so that joins also find
    the tree of null.
    """
    leaves = stored(leaves, "leaves")
    order = ["tree", "key", "leaf"]
    ranges = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    spread = stored(ranges.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    spread = spread.withColumn("tree", F.struct("tree")).withColumn("part", F.shiftright("at", 33))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        spread.groupBy("tree", "part")
        .agg(F.count("*").alias("n"), F.min("at").alias("first"))
        .select(
            "tree",
            "part",
            (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("n").over(Window.partitionBy("tree")).alias("leaves"),
        ),
        "starts",
    )
    place = F.col("at") + F.col("shift")
    columns = [name for name in leaves.columns if name != "tree"]
    return stored(
        spread.join(starts, ["tree", "part"])
        .groupBy("tree", F.floor(place / BLOCK).alias("block"), "leaves")
        .agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), *columns))).alias("rows")),
        "blocks",
    )


def _exchanged(blocks: DataFrame) -> DataFrame:
    """The root of its tree (top) and the upper part of its leaves' proofs (upper) for every block."""
    state = stored(
        _with_levels(blocks).select("tree", "block", "leaves", "height", F.col("n3")[0].alias("top"), F.expr(f"cast(array() AS {_PATH})").alias("upper")),
        "swap",
    )
    count = f"((leaves + {BLOCK - 1}) div {BLOCK})"
    done = state.where("height <= 3")
    for level in range(3, state.agg(F.max("height")).first()[0] or 0):
        going = state.where(f"height > {level}")
        # The subtrees beside a block start `reach` apart; one with fewer blocks answers with those it has.
        reach = FANOUT ** (level - 3)
        first = f"(block - block % {reach * FANOUT} + k * {reach})"
        asked = f"""inline(transform(filter(sequence(0, {FANOUT - 1}), k -> {first} < {count}), k -> named_struct(
            'k', k, 'partner', {first} + block % {reach} % least({reach}, {count} - {first}))))"""
        groups = (
            going.selectExpr("tree", "block", asked)
            .join(going.select("tree", F.col("block").alias("partner"), "top"), ["tree", "partner"])
            .groupBy("tree", "block")
            .agg(F.array_sort(F.collect_list(F.struct("k", "top"))).alias("group"))
            .select("tree", "block", F.col("group.top").alias("group"))
        )
        own = f"int(block div {reach} % {FANOUT})"
        state = stored(
            going.drop("top").join(groups, ["tree", "block"]).select(
                "tree", "block", "leaves", "height",
                F.sha2(F.array_join("group", ""), 256).alias("top"),
                F.expr(f"array_append(upper, {_beside('group', own)})").alias("upper"),
            ),
            "swap",
        )
        done = done.unionAll(state.where(f"height = {level + 1}"))
    return done.select("tree", "block", "top", "upper")


def _rows(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """The leaves of `blocks` with all their columns, their whole proof, and the other columns of `paths`."""
    names = [field.name for field in blocks.schema["rows"].dataType.elementType]
    carried = [name for name in paths.columns if name not in ("tree", "block", "upper")]
    # A run of leaves shares all levels but the lowest, so rows stay small while blocks are taken apart.
    shared = f"""concat(if(height >= 2, array({_beside('n1', 'r')}), cast(array() AS {_PATH})),
        if(height >= 3, array({_beside('n2', f'int(r div {FANOUT})')}), cast(array() AS {_PATH})), upper)"""
    runs = _with_levels(blocks.join(paths, ["tree", "block"])).selectExpr(
        "tree", "height", *carried,
        f"""inline(transform(sequence(0, int((size(rows) - 1) div {FANOUT})), r -> named_struct(
            'run', slice(rows, r * {FANOUT} + 1, {FANOUT}), 'nodes', slice(n0, r * {FANOUT} + 1, {FANOUT}), 'shared', {shared})))""",
    )
    leaves = runs.selectExpr(
        "tree.tree", *carried,
        f"""inline(transform(run, (leaf, i) -> named_struct('row', leaf,
            'proof', if(height >= 1, concat(array({_beside('nodes', 'i')}), shared), shared))))""",
    )
    return leaves.select("tree", *[f"row.{name}" for name in names if name != "place"], *carried, "proof")


def manifest(leaves: DataFrame) -> DataFrame:
    """`leaves` with the root of their source (subroot), the root of all, and a proof.

    `leaves` has source, doc_id, leaf (see `leaf_digest`) and any other columns
    but subroot, root, proof and those named in this module.  `proof` has one
    entry per level, with the digests before and after the node on the way up.
    """
    blocks = _blocks(leaves.withColumnsRenamed({"source": "tree", "doc_id": "key"}))
    upper = stored(_exchanged(blocks), "upper")
    subroots = _blocks(
        upper.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree.tree").alias("key"), F.col("top").alias("leaf"))
    )
    roots = _rows(subroots, _exchanged(subroots)).select(
        F.struct(F.col("key").alias("tree")).alias("tree"), F.col("top").alias("root"), F.col("proof").alias("last")
    )
    paths = upper.join(stored(roots, "roots"), "tree").select(
        "tree", "block", F.col("top").alias("subroot"), "root", F.concat("upper", "last").alias("upper")
    )
    return _rows(blocks, stored(paths, "paths")).withColumnsRenamed({"tree": "source", "key": "doc_id"})


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to along a proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def audit(docs: DataFrame) -> DataFrame:
    """Check documents as they are found now against the manifest of what was recorded.

    `docs` has the recorded columns of documents and `text_now`, the text as it
    is found now.  Returns doc_id, leaf, subroot, root, a digest of the proof,
    the root that the document leads to now, and whether it is the recorded one.
    """
    recorded = leaf_digest(*[F.col(name) for name in COLUMNS])
    now = leaf_digest(*[F.col("text_now" if name == "text" else name) for name in COLUMNS])
    leaves = docs.select("source", "doc_id", recorded.alias("leaf"), F.when(~F.col("text").eqNullSafe(F.col("text_now")), now).alias("leaf_now"))
    beside = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return (
        manifest(leaves)
        .withColumn("folded_root", F.when(F.col("leaf_now").isNull(), folded(F.col("leaf"), F.col("proof"))).otherwise(folded(F.col("leaf_now"), F.col("proof"))))
        .select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
    )
