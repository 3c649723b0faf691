"""The trie of conversations by their shared first turns.

Every distinct sequence of first turns is a node.  Its digest combines the hashes of
its turns, so a conversation's digests come from one pass in turn order.

1. A merged count sketch over all digests never counts one too low.  A prefix that it
   counts once belongs to one conversation only, as do all longer ones, and such a
   tail of nodes is written where it is found.
2. Only prefixes that may be shared are grouped exactly, partly before the shuffle.
3. Sums over subtrees need no walk through the levels.  Each node is owned by its
   smallest member.  A conversation owns the end of its path, from some depth on; in
   any subtree it adds the turns that it does not own, and a leaf if it owns one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeweave.llm.blocks import spread_lookup
from placeweave.llm.sketches import SKETCH_SCHEMA, cells_for, may_repeat, merged_sketch, repeated_bits, row_cells, sketch_batches
from placeweave.llm.storage import WorkTables

_DIGEST = ["a", "b"]
_PARENT = ["pa", "pb"]


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    The nodes have ``owner`` (the smallest conversation that starts with the prefix),
    ``depth`` (0 for the root, which starts every conversation), ``parent_owner`` (null
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_chars``: over
    the node's subtree, the characters of last turns that repeat an earlier conversation.
    ``owner`` and ``depth`` identify a node.  The second table has ``id, owner, depth``.

    ``conversations`` may name further conversations, which have no turns.  A null role
    or text counts as empty and a null order comes first; turns with equal order are put
    in an order that depends only on their content.  Every row is a turn, repeated ones
    too.  Rows with a null id are left out.  Without conversations both tables are empty.
    """
    work = WorkTables(turns.sparkSession)
    prefixes = work.store("prefixes", _prefixes(turns, conversations, id_col, order_col, role_col, text_col))
    cells = cells_for(prefixes.count())
    repeated = merged_sketch(prefixes.select("a").mapInArrow(_sketch(cells), SKETCH_SCHEMA), 2 * cells, repeated_bits)
    schema = prefixes.schema.simpleString()[len("struct<") : -1].replace(":", " ")
    marked = work.store("marked", prefixes.mapInArrow(_marked(repeated), f"{schema}, shared boolean, parent_shared boolean"))
    work.release("prefixes")

    own = marked.where("not shared")
    groups = work.store(
        "groups",
        marked.where("shared").groupBy(*_DIGEST).agg(
            F.min("id").alias("owner"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"),
            *(F.min(c).alias(c) for c in ("pa", "pb", "depth", "before")),
        ),
    )
    below = own.where("parent_shared").select("id", "depth", "last", *_PARENT)
    branches = work.store("branches", groups.where("depth > 0").select("owner", "depth", *_PARENT).unionByName(below.select(F.col("id").alias("owner"), "depth", *_PARENT)))
    children = branches.groupBy(*_PARENT).agg(F.count("*").alias("n_children")).withColumnsRenamed({"pa": "a", "pb": "b"})
    nodes = work.store("nodes", groups.join(children, _DIGEST, "left").fillna(0, ["n_children"]))

    # What each conversation adds to the subtrees it is in: characters before the part it owns, and whether it owns a leaf.
    owned = nodes.select(F.col("owner").alias("id"), F.col("before").alias("repeated"), (F.col("n_children") == 0).alias("leaf"))
    tails = own.where("last or parent_shared").select("id", F.col("before").alias("repeated"), F.col("last").alias("leaf"))
    whole = marked.where("last and shared").select("id", (F.col("before") + F.col("chars")).alias("repeated"), F.lit(False).alias("leaf"))
    shares = owned.unionByName(tails).unionByName(whole).groupBy("id").agg(F.min("repeated").alias("repeated"), F.max("leaf").alias("leaf"))
    sums = (
        marked.where("shared").select("id", "before", *_DIGEST).join(shares, "id").groupBy(*_DIGEST)
        .agg(F.count_if("leaf").alias("n_leaves"), F.sum(F.greatest(F.lit(0), F.col("repeated") - F.col("before"))).alias("saved_chars"))
    )

    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("owner").alias("parent_owner"), "n_children")
    above = spread_lookup(branches, parents, _PARENT, "n_children").select("owner", "depth", "parent_owner")
    shared = nodes.join(sums, _DIGEST).select("owner", "depth", "n_convs", "n_children", "n_leaves", "saved_chars")
    single = own.select(
        F.col("id").alias("owner"), "depth", F.lit(1).cast("long").alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_chars"), "parent_shared",
    )
    # A parent that was not found is a single prefix, so it has the same owner.
    above_or_own = F.when(F.col("depth") > 0, F.coalesce("parent_owner", "owner"))
    looked_up = shared.unionByName(single.where("parent_shared").drop("parent_shared")).join(above, ["owner", "depth"], "left").withColumn("parent_owner", above_or_own)
    local = single.where("not parent_shared").drop("parent_shared").withColumn("parent_owner", F.col("owner"))
    columns = ["owner", "depth", "parent_owner", "n_convs", "n_children", "n_leaves", "saved_chars"]
    ends = spread_lookup(marked.where("last and shared").select("id", "depth", *_DIGEST), nodes.where("n_ends > 0").select("owner", "n_ends", *_DIGEST), _DIGEST, "n_ends")
    alone = own.where("last").select("id", F.col("id").alias("owner"), "depth")
    return looked_up.select(*columns).unionByName(local.select(*columns)), ends.select("id", "owner", "depth").unionByName(alone)


def _prefixes(turns, conversations, id_col, order_col, role_col, text_col) -> DataFrame:
    """One row per conversation and prefix: digests of the prefix and of its parent, the
    characters in its last turn and before it, and whether the conversation ends there."""
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col)]
    hashed = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(order_col).alias("turn"), F.length(content[1]).cast("long").alias("chars"),
        F.xxhash64(F.lit(1), *content).alias("x"), F.xxhash64(F.lit(2), *content).alias("y"),
    )
    order = Window.partitionBy("id").orderBy("turn", "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    steps = placed.select(
        "id", "depth", "chars", F.lead("depth").over(order).isNull().alias("last"), (F.sum("chars").over(so_far) - F.col("chars")).alias("before"),
        *(F.bit_xor(F.xxhash64("depth", h)).over(so_far).alias(d) for h, d in zip("xy", _DIGEST)), F.xxhash64("depth", "x").alias("x"), F.xxhash64("depth", "y").alias("y"),
    )
    prefixes = steps.select("id", "depth", "chars", "before", "last", *_DIGEST, F.col("a").bitwiseXOR(F.col("x")).alias("pa"), F.col("b").bitwiseXOR(F.col("y")).alias("pb"))
    ids = hashed.select("id", F.lit(False).alias("last"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.lit(True).alias("last")))
    ids = ids.groupBy("id").agg(F.min("last").alias("last"))
    zero = F.lit(0).cast("long")
    return prefixes.unionByName(ids.select("id", "last", *(zero.alias(c) for c in ("depth", "chars", "before", *_DIGEST, *_PARENT))))


def _sketch(cells: int):
    def sketch(batches):
        digests = (batch.column(0).to_numpy().view(np.uint64) for batch in batches)
        return sketch_batches((np.concatenate(row_cells(some, cells)) for some in digests), 2 * cells)

    return sketch


def _marked(repeated: np.ndarray):
    """Whether each prefix, and its parent, may belong to several conversations; the root always counts as shared."""

    def marked(batches):
        for batch in batches:
            depth = batch.column("depth").to_numpy()
            flags = [
                may_repeat(repeated, batch.column(c).to_numpy().view(np.uint64)) | (depth <= root) for c, root in (("a", 0), ("pa", 1))
            ]
            yield pa.record_batch([*batch.columns, *map(pa.array, flags)], names=[*batch.schema.names, "shared", "parent_shared"])

    return marked


def member_digests(ends: DataFrame, run: int = 10_000) -> DataFrame:
    """``owner, depth, sha256`` of the conversations that end at each node: their decimal
    ids in ascending order, joined by commas.

    Ids are first joined in runs of about ``run`` by tasks that share out large nodes;
    each node's runs are then hashed one after another, as a digest needs them in order.
    """
    node = ["owner", "depth"]
    joined = (
        ends.repartitionByRange(*node, "id").sortWithinPartitions(*node, "id").select(*node, "id")
        .mapInArrow(_runs(run), "owner long, depth long, first long, ids string")
    )
    return joined.repartition(*node).sortWithinPartitions(*node, "first").mapInArrow(_hashed, "owner long, depth long, sha256 string")


def _runs(size: int):
    def runs(batches):
        for batch in batches:
            owner, depth, ids = (c.to_numpy() for c in batch.columns)
            if not len(ids):
                continue
            new = np.flatnonzero((np.diff(owner) != 0) | (np.diff(depth) != 0)) + 1
            starts = np.unique(np.concatenate([[0], new, np.arange(0, len(ids), size)]))
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])]
            yield pa.record_batch([*(pa.array(c[starts]) for c in (owner, depth, ids)), pa.array(texts)], names=["owner", "depth", "first", "ids"])

    return runs


def _hashed(batches):
    node, digest = None, None
    for batch in batches:
        done = []
        for *now, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if now == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = now, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c) for c in zip(*rows)], names=["owner", "depth", "sha256"])
