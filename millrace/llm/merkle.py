"""A Merkle manifest of a dataset: one root digest, and for each document the proof that it belongs to it.

The trees are built by time-forward processing. Every node has a label, and sends its digest to its parent's
label. The messages go through an external priority queue, which is Spark's sorted shuffle: it delivers them in the
order of labels and spills to disk what doesn't fit. Labels rise level by level, so a level is one delivery. A second sweep in
the opposite order sends each node's own way to the root down to its children, until the leaves hold their proofs.
No step gathers more than the children of one node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.tables import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The digests beside a node at each level above it, in order: those before it and those after it.
WAY = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of all parts one after another, as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A field's bytes in a leaf: its UTF-8 length, a colon and the value, or a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(text: Column) -> Column:
    """A document's leaf, with ``text`` in the place of its text."""
    return digest(*(field(F.col(name)) for name in FIELDS[:-1]), field(text))


def numbered(leaves: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add tree, at and n: the number of a row's group in the order of groups, the row's place in it, and its size.

    Rows are dealt to sorted ranges, so a large group lies in many tasks; a small table of the groups'
    parts in each range gives the places. Equal rows take neighbouring places.
    """
    tied = leaves.withColumn("tie", F.monotonically_increasing_id())
    keys = [group, *order, "tie"]
    ranged = tied.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie")
    placed = stored(ranged.withColumn("place", F.monotonically_increasing_id()), "merkle-places")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    own = Window.partitionBy("group")
    parts = (
        placed.groupBy(F.col(group).alias("group"), F.col("part").alias("range"))
        .agg(F.min("place").alias("first"), F.count("*").alias("rows"))
        .withColumn("before", F.sum("rows").over(own.orderBy("range")) - F.col("rows"))
        .withColumn("n", F.sum("rows").over(own))
        .withColumn("tree", F.min("first").over(own))
    )
    same = (F.col("part") == F.col("range")) & F.col(group).eqNullSafe(F.col("group"))
    return (
        placed.join(parts, same)
        .withColumn("at", F.col("before") + F.col("place") - F.col("first"))
        .drop("place", "part", "group", "range", "first", "rows", "before")
    )


def sweep_up(nodes: DataFrame, width: int) -> list[DataFrame]:
    """The inner nodes of all trees, level by level, from numbered leaves (tree, at, n, digest).

    Each level has tree, at, n (nodes of the tree on this level), digest, and the digests of the
    children in order. Trees of a single node end; the last level holds the last top.
    """
    levels, below = [], nodes
    largest = nodes.agg(F.max("n")).first()[0] or 0
    while largest > 1:
        messages = below.where("n > 1").select(
            "tree", F.expr(f"at div {width}").alias("to"), F.expr(f"cast(ceil(n / {width}) as long)").alias("n"), F.struct("at", "digest").alias("child")
        )
        delivered = messages.groupBy("tree", "to", "n").agg(F.sort_array(F.collect_list("child"))["digest"].alias("children"))
        below = stored(
            delivered.select("tree", F.col("to").alias("at"), "n", F.sha2(F.array_join("children", ""), 256).alias("digest"), "children"), "merkle-level"
        )
        levels.append(below)
        largest = -(-largest // width)
    return levels


def beside(width: int) -> Column:
    """The digests beside a node among all its parent's children."""
    own = (F.col("at") % width).cast("int")
    return F.struct(
        F.array_join(F.slice("siblings", F.lit(1), own), "").alias("before"),
        F.array_join(F.slice("siblings", own + 2, F.lit(width)), "").alias("after"),
    )


def sweep_down(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, width: int) -> DataFrame:
    """The numbered leaves with ``way``, their way to the root, and the other columns of ``tops``.

    ``tops`` has one row per tree: tree, the way from its top to the root, and any columns that all its nodes get.
    """
    carried = [c for c in tops.columns if c not in ("tree", "way")]
    above = None
    for level in [*reversed(levels), nodes]:
        reached = level.where("n = 1").join(tops, "tree")
        if above is not None:
            messages = above.select("tree", F.col("at").alias("to"), F.col("children").alias("siblings"), "way", *carried)
            below = level.where("n > 1").withColumn("to", F.expr(f"at div {width}")).join(messages, ["tree", "to"])
            reached = reached.unionByName(below.withColumn("way", F.concat(F.array(beside(width)), "way")).drop("to", "siblings"))
        above = reached
    return above


def folded(leaf: Column, way: Column) -> Column:
    """The root that a leaf digest leads to along a way."""
    return F.aggregate(way, leaf, lambda own, step: digest(step["before"], own, step["after"]))


def manifest(documents: DataFrame, current_text: Column | None = None, width: int = 16) -> DataFrame:
    """Leaf, roots and proof of each document, and whether its current text still belongs to the root.

    Needs doc_id, source, lang, n_chars and text. A source's leaves stand in the order of doc_id, and every ``width``
    nodes in a row become one, until one is left, the source's subroot; subroots in the order of
    sources, null first, become the root in the same way. ``current_text`` is an expression for the text as it is found
    now, by default the text itself.

    Returns doc_id, leaf, subroot, root, way (the digests beside the leaf and its ancestors),
    folded_root (from the current text's leaf along the way) and verified (whether that is the root).

    Nulls in any column are values of their own; an empty text differs from null. Rows with the same doc_id
    stand in the order of their leaves, repeated rows side by side, each with its own proof. An empty table gives no
    rows. Other columns are left out.
    """
    text = F.col("text") if current_text is None else current_text
    own = documents.select(*FIELDS)
    leaves = stored(
        own.select("doc_id", "source", leaf_digest(F.col("text")).alias("digest"), leaf_digest(text).alias("current")), "merkle-leaves"
    )
    nodes = stored(numbered(leaves, "source", ["doc_id", "digest"]).drop("source"), "merkle-nodes")
    levels = sweep_up(nodes.select("tree", "at", "n", "digest"), width)

    tops = nodes.select("tree", "n", "digest")
    for level in levels:
        tops = tops.unionByName(level.select("tree", "n", "digest"))
    subroots = tops.where("n = 1").select(F.lit(0).alias("all"), F.col("tree").alias("under"), "digest")
    upper = stored(numbered(subroots, "all", ["under"]).drop("all"), "merkle-subroots")
    upper_levels = sweep_up(upper.drop("under"), width)
    root = (upper_levels[-1] if upper_levels else upper).select("tree", F.col("digest").alias("root"), F.array().cast(WAY).alias("way"))
    ways = sweep_down(upper, upper_levels, root, width)
    tops = stored(ways.select(F.col("under").alias("tree"), F.col("digest").alias("subroot"), "root", "way"), "merkle-tops")

    reached = sweep_down(nodes, levels, tops, width).withColumn("folded_root", folded(F.col("current"), F.col("way")))
    return reached.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "way", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def proof_text(way: Column) -> Column:
    """All digests of a way, from the leaf's siblings up, left to right."""
    return F.array_join(F.transform(way, lambda step: F.concat(step["before"], step["after"])), "")
