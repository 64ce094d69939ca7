"""A prefix trie over conversations, built from blocks of turns.

Conversations that begin with the same turns share nodes of the trie.  A node at
depth ``d`` stands for one distinct sequence of first ``d`` turns, and its members
are the conversations that begin with it.

Turns are not compared one by one across all conversations.  Every conversation is
cut into blocks of a fixed number of turns, and each block gets a digest of all
turns up to its end.  Conversations are grouped by these digests first.  Only where
the blocks behind one prefix differ are their inner turn boundaries compared, on one
representative of each distinct block; a block without siblings is a plain chain.

Sums over subtrees need no walk through the trie: they are sums over a node's
members, to which each conversation brings what the nodes add of which it is the
smallest member.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.tables import map_batches, stored

BLOCK_TURNS = 4
WORD = r"[^ \t-\r]+"
#: Ids that one row carries on their way into a digest.
IDS_A_ROW = 4096
NO_MEMBERS = sha256(b"").hexdigest()


def turn_digests(turns: DataFrame) -> DataFrame:
    """Each turn's digest of role and text and its number of words."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )


def turn_blocks(turns: DataFrame, size: int) -> DataFrame:
    """Cut conversations into blocks of ``size`` turns, each with the digest of all turns so far.

    ``prefix`` is the digest before the block and ``before`` the number of words there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "block", "prefix", "digest", "before", "turns", "words", "last"]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.bool_()]
        now, number, prefix, before, turns, words, out = None, 0, b"", 0, [], [], []

        def close(last: bool) -> None:
            nonlocal number, prefix, before, turns, words
            digest = md5(prefix + b"".join(turns)).digest()
            out.append((now, number, prefix, digest, before, turns, words, last))
            number, prefix, before, turns, words = number + 1, digest, before + sum(words), [], []

        def flush() -> pa.RecordBatch:
            columns = zip(*out) if out else [[] for _ in names]
            batch = pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)
            out.clear()
            return batch

        for batch in batches:
            for conv_id, digest, n in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if conv_id != now:
                    if turns:
                        close(True)
                    now, number, prefix, before = conv_id, 0, b"", 0
                elif len(turns) == size:
                    close(False)
                turns.append(digest)
                words.append(n)
            yield flush()
        if turns:
            close(True)
            yield flush()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
    return map_batches(
        ordered.select("conv_id", "digest", "words"),
        run,
        "conv_id long, block long, prefix binary, digest binary, before long, turns array<binary>, words array<long>, last boolean",
    )


def _boundary(count: Column) -> Column:
    """The digest of a block's prefix and its first ``count`` turns."""
    turns = F.aggregate(F.slice("turns", 1, count), F.col("prefix"), lambda so_far, turn: F.concat(so_far, turn))
    return F.when(count == 0, F.col("prefix")).otherwise(F.unhex(F.md5(turns)))


def refine(classes: DataFrame, size: int, combine: dict) -> DataFrame:
    """One row per node, from distinct blocks that say whether they have siblings.

    ``combine`` maps the columns that each node takes from its blocks to the aggregate
    that joins them.  Only blocks with siblings are grouped by their turn boundaries.
    """
    at = F.col("at")
    turns = classes.select("*", F.explode(F.sequence(F.lit(1), F.size("turns"))).alias("at")).select(
        _boundary(at).alias("node"),
        _boundary(at - 1).alias("parent"),
        (F.col("block") * size + at).alias("depth"),
        F.element_at("words", at).alias("n_words"),
        (F.col("before") + F.aggregate(F.slice("words", 1, at - 1), F.lit(0).cast("long"), lambda a, b: a + b)).alias("before"),
        *combine,
        "siblings",
    )
    fixed = ["node", "parent", "depth", "n_words", "before"]
    grouped = turns.where("siblings").groupBy(*fixed).agg(*(f(name).alias(name) for name, f in combine.items()))
    return grouped.union(turns.where("NOT siblings").select(*fixed, *combine))


def digest_of_ids(ends: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of its ``conv_id`` values in ascending order, joined by commas.

    The ids are sorted over all tasks and joined to long pieces of text there, so that
    the one task that must read a node's ids in order gets few rows.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids = None, []

        def piece() -> pa.RecordBatch:
            text = ",".join(map(str, ids))
            return pa.record_batch([[now], [ids[0]], [text]], names=["node", "first_id", "ids"])

        for batch in batches:
            for node, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ids and (node != now or len(ids) == IDS_A_ROW):
                    yield piece()
                    ids = []
                now = node
                ids.append(conv_id)
        if ids:
            yield piece()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node == now:
                    state.update(b"," + text.encode())
                    continue
                if state:
                    done.append((now, state.hexdigest()))
                now, state = node, sha256(text.encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
        if state:
            yield pa.record_batch([[now], [state.hexdigest()]], names=["node", "ends_sha256"])

    pieces = map_batches(ends.select("node", "conv_id").orderBy("node", "conv_id"), runs, "node binary, first_id long, ids string")
    pieces = pieces.repartition("node").sortWithinPartitions("node", "first_id").select("node", "ids")
    return map_batches(pieces, digests, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The nodes of the prefix trie over conversations.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.  Turns are
    ordered by ``turn``, null first, and equal ones by a digest of their content.
    ``conversations`` may list further ``conv_id`` values, for conversations without turns.

    Returns one row per node, the root included: ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (smallest member of the parent, null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in the subtree, itself
    included), ``saved_tokens`` (words of the subtree's turns that need not be read again
    when each node is processed once) and ``ends_sha256`` (digest of the ids of the members
    that end here).

    A null role or text counts as empty.  Repeated rows are turns of their own.  Rows without
    a ``conv_id`` are ignored.  Empty tables give an empty result.
    """
    blocks = stored(turn_blocks(turn_digests(turns), block_turns), "turn_blocks")
    ids = blocks.where("block = 0").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    ids = stored(ids.distinct(), "conversations")

    kept = [F.first(name).alias(name) for name in ("before", "turns", "words")]
    classes = blocks.groupBy("block", "prefix", "digest").agg(
        *kept, F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    classes = stored(classes, "distinct_blocks")
    # All first blocks follow the root, so they are siblings without a look at their prefix.
    alone = stored(classes.where("block > 0").groupBy("prefix").agg(F.count("*").alias("n")), "siblings").where("n = 1")
    classes = classes.join(alone.select("prefix", F.lit(False).alias("siblings")), "prefix", "left")
    classes = stored(classes.withColumn("siblings", F.coalesce("siblings", F.lit(True))), "distinct_blocks")

    nodes = stored(refine(classes, block_turns, {"n_convs": F.sum, "conv_id": F.min}), "trie_nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    nodes = stored(nodes, "trie_nodes")

    # What each conversation adds to the sums of every node it belongs to: all its words, and the
    # words and leaves of the nodes of which it is the smallest member.
    owned = nodes.groupBy("conv_id").agg(
        F.sum("n_words").alias("own_words"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves")
    )
    total = F.col("before") + F.aggregate("words", F.lit(0).cast("long"), lambda a, b: a + b)
    shares = blocks.where("last").select("conv_id", total.alias("all_words")).join(owned, "conv_id", "left")
    shares = stored(shares.fillna(0), "conversation_shares")
    sums = {name: F.sum for name in ("all_words", "own_words", "leaves")}
    by_block = blocks.select("conv_id", "digest").join(shares, "conv_id").groupBy("digest").agg(
        *(f(name).alias(name) for name, f in sums.items())
    )
    by_node = stored(refine(classes.join(by_block, "digest"), block_turns, sums), "subtree_sums").select("node", *sums)

    root = ids.agg(F.min("conv_id"), F.count("*")).first()
    if root[1] == 0:
        return _result(nodes.where("false").join(by_node, "node"), "", F.lit(None), F.lit(None), F.lit(None))
    ends = blocks.where("last").select(F.col("digest").alias("node"), "conv_id")
    turnless = ids.join(ends.select("conv_id"), "conv_id", "left_anti").select(F.lit(b"").alias("node"), "conv_id")
    ends = digest_of_ids(ends.union(turnless))

    # Nodes below the root know their parent's smallest member; they keep out of a join on one key.
    above = F.when(F.col("depth") == 1, F.col("node")).otherwise(F.col("parent"))
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    smallest = shares.select("conv_id", (F.col("own_words") - F.col("all_words")).alias("unshared"))
    inner = (
        nodes.withColumn("above", above)
        .join(parents, "above")
        .join(by_node, "node")
        .join(smallest, "conv_id")
        .join(ends, "node", "left")
    )
    parent = F.when(F.col("depth") == 1, F.lit(root[0])).otherwise(F.col("parent_conv_id"))
    saved = F.col("all_words") - F.col("own_words") + F.col("unshared") - (F.col("n_convs") - 1) * F.col("before")
    top = shares.agg(
        F.coalesce(F.sum(F.col("all_words") - F.col("own_words")), F.lit(0)).alias("saved"),
        F.greatest(F.sum("leaves"), F.lit(1)).alias("leaves"),
    ).crossJoin(nodes.where("depth = 1").agg(F.count("*").alias("n_children")))
    top = top.withColumn("node", F.lit(b"")).join(ends, "node", "left")
    top = top.select(
        F.lit(root[0]).cast("long").alias("conv_id"),
        F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(root[1]).cast("long").alias("n_convs"),
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
    )
    return top.union(_result(inner, NO_MEMBERS, parent, saved, F.col("ends_sha256")))


def _result(nodes: DataFrame, no_members: str, parent: Column, saved: Column, ends: Column) -> DataFrame:
    return nodes.select(
        "conv_id",
        "depth",
        parent.cast("long").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        saved.cast("long").alias("saved_tokens"),
        F.coalesce(ends.cast("string"), F.lit(no_members)).alias("ends_sha256"),
    )
