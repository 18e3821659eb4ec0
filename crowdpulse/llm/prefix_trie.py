"""A trie of conversations that begin with the same turns, built by halving depths.

The sequences are cut at half their depth. The prefixes up to the cut get names, each the
smallest conversation that begins so, which leaves an upper trie and, below every name, a
forest of remainders. Both are cut again in the same way. All pieces of one height are
worked on in the same few joins, so a trie of depth ``d`` takes about ``log2(d)`` rounds
each down and up, however deep a single conversation is. Sums over subtrees are grafted
upwards: a forest's totals go to its cut prefix and to that prefix's ancestors in the upper
trie.

Turns are one short row each throughout, so neither one endless conversation nor one very
common opening has to fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdpulse.llm.common import stored, text_or_empty

IDS_PER_PIECE = 10  # bits: lists of identifiers are joined in pieces of at most 1024


def digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, position, item, size`` for turns with ``conv_id, turn, role, text``.

    Positions count from 1 in the order of ``turn``, nulls first; turns of equal number
    follow their digests. ``item`` is a digest of role and text, ``size`` the text's code
    points; a null role or text is empty. Turns without ``conv_id`` belong to no
    conversation and are left out.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        digest(F.octet_length(role).cast("string"), F.lit(":"), role, text).alias("item"), F.length(text).cast("bigint").alias("size"),
    )
    # Neighbours in the order get consecutive numbers, except where one task's rows end.
    order = ["conv_id", F.asc_nulls_first("turn"), "item"]
    ordered = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "turn-order"
    )
    task = F.shiftright("at", 33)
    runs = ordered.groupBy("conv_id", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("conv_id", "task", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return ordered.withColumn("task", task).join(runs, ["conv_id", "task"]).select(
        "conv_id", (F.col("at") + F.col("shift")).alias("position"), "item", "size"
    )


def name_prefixes(sequences: DataFrame, conversations: DataFrame, levels: int) -> DataFrame:
    """``conv_id, depth, node``: the name of every prefix of every conversation, from the empty one on."""
    segments = [sequences.select("conv_id", (F.col("position") - 1).alias("start"), "item")]
    for level in range(1, levels):
        # Two halves of full length make one longer segment.
        start = F.col("start") - F.pmod("start", F.lit(1 << level))
        halves = segments[-1].groupBy("conv_id", start.alias("first")).agg(
            F.count("*").alias("n"), F.min_by("item", "start").alias("upper"), F.max_by("item", "start").alias("lower")
        )
        joined = halves.where("n = 2").select("conv_id", F.col("first").alias("start"), digest(F.col("upper"), F.col("lower")).alias("item"))
        segments.append(stored(joined, "segments"))

    root = conversations.agg(F.min("conv_id")).first()[0]
    known = conversations.select("conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(root).cast("bigint").alias("node"))
    for level in reversed(range(levels)):
        # Tries are cut below every known prefix at once.
        cut = known.join(segments[level].withColumnRenamed("start", "depth"), ["conv_id", "depth"]).select(
            "conv_id", (F.col("depth") + (1 << level)).alias("depth"), F.col("node").alias("below"), "item"
        )
        names = cut.groupBy("depth", "below", "item").agg(F.min("conv_id").alias("node"))
        named = stored(cut.join(names, ["depth", "below", "item"]).select("conv_id", "depth", "node"), "prefixes")
        known = known.unionByName(named)
    return known


def graft_totals(nodes: DataFrame, prefixes: DataFrame, values: list[str], levels: int) -> DataFrame:
    """Sum ``values`` over the subtree of each node (``depth, node``; ``parent`` is one level up)."""
    key, sums = ["depth", "node"], [F.sum(v).alias(v) for v in values]
    parts = nodes.select(*key, *values)
    for level in range(levels):
        height = 1 << level
        # Forests that start at odd multiples of this height hang below the trie over the even multiple before.
        tops = parts.where(F.pmod("depth", F.lit(2 * height)) == height).groupBy(*key).agg(*sums)
        grafts = tops.join(nodes.select(*key, "parent"), key).groupBy("depth", F.col("parent").alias("conv_id")).agg(*sums)
        upper = prefixes.select("conv_id", F.col("depth").alias("above"), "node", (F.col("depth") - F.pmod("depth", F.lit(height)) + height).alias("depth"))
        added = grafts.join(upper.where(F.pmod("depth", F.lit(2 * height)) == height), ["conv_id", "depth"])
        parts = parts.unionByName(stored(added.groupBy(F.col("above").alias("depth"), "node").agg(*sums), "grafts"))
    return parts.groupBy(*key).agg(*sums)


def prefix_trie(sequences: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie over ``sequences`` (as ``number_turns`` returns them), and the prefixes of each conversation.

    A node is a distinct run of first turns; it is known by its ``depth`` and the smallest
    conversation that begins with it. Columns of nodes: ``conv_id`` (that conversation),
    ``depth``, ``parent_conv_id`` (null at the root), ``n_convs`` (conversations that begin so),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included) and
    ``saved``: over its subtree, the sizes of last turns that need not be repeated because an
    earlier conversation has them. Columns of prefixes: ``conv_id``, ``depth``, ``node``.

    ``conversations`` lists further identifiers, whose conversations may have no turn; they
    belong to the root alone. Without any conversation there is no node.
    """
    sequences = stored(sequences, "sequences")
    ids = sequences.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint").alias("conv_id")))
    ids = stored(ids.distinct(), "conversations")
    deepest = sequences.agg(F.max("position")).first()[0] or 0
    levels = int(deepest).bit_length()
    prefixes = stored(name_prefixes(sequences, ids, levels), "prefixes")

    first = prefixes.where("conv_id = node")
    above = prefixes.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    size = sequences.select(F.col("conv_id").alias("node"), F.col("position").alias("depth"), "size")
    members = prefixes.groupBy("depth", "node").agg(F.count("*").alias("n_convs"))
    nodes = first.select("depth", "node").join(above, ["node", "depth"], "left").join(size, ["node", "depth"], "left").join(members, ["node", "depth"])
    nodes = stored(nodes, "nodes")
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["node", "depth"], "left").select(
        "depth", "node", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.coalesce("size", F.lit(0))).cast("bigint").alias("saved"),
    )
    nodes = stored(nodes, "nodes")
    totals = graft_totals(nodes, prefixes, ["n_leaves", "saved"], levels)
    nodes = nodes.drop("n_leaves", "saved").join(totals, ["depth", "node"]).select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved"
    )
    return nodes, prefixes


def digest_ends(prefixes: DataFrame) -> DataFrame:
    """``depth, node, ends_sha256``: SHA-256 of the identifiers of conversations that end at a node, joined by commas.

    Identifiers are in numeric order. They are joined in short pieces first; a task reads the
    pieces of a node one after another and never holds them all.
    """
    last = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"), F.max("depth").alias("depth"))
    piece = F.shiftright("conv_id", IDS_PER_PIECE).alias("piece")
    pieces = last.groupBy("depth", "node", piece).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = pieces.repartition("depth", "node").sortWithinPartitions("depth", "node", "piece")
    names = ["depth", "node", "ends_sha256"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for depth, node, ids in zip(*(batch[c].to_pylist() for c in ("depth", "node", "ids")), strict=True):
                if (depth, node) == key:
                    state.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((*key, state.hexdigest()))
                key, state = (depth, node), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema)
        if key is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*key, state.hexdigest()), strict=True))], schema)

    schema = pa.schema([("depth", pa.int64()), ("node", pa.int64()), ("ends_sha256", pa.string())])
    return ordered.mapInArrow(work, "depth bigint, node bigint, ends_sha256 string")
