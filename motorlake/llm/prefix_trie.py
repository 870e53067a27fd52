"""The tree of conversation beginnings, with totals over every subtree.

Conversations that start with the same turns share the nodes for them, so the
tree shows where they branch and what a model saves by reading shared
beginnings once.  A node is named by its depth and the smallest conversation
that passes through it.

Totals over subtrees come from a centroid decomposition.  A component of the
tree is split at its centroid: the lowest node with at least half of the
component's weight below it.  What lies below is added up once, and the sum is
added to all nodes on the way from the centroid to the component's top, which
are just those with half the weight below them.  Each part then has at most half
the weight, so a few rounds make all components small enough for one task,
however deep or wide the tree is.  The small ones are added up as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motorlake.llm.components import ensure_checkpoint_folder

#: Turn numbers of one conversation that are put in order together.
SPAN = 1024
#: Components of at most this weight are added up in one task ...
SMALL = 1 << 17
#: ... or of this share of all weight, so that no more than so many are larger and their list can be broadcast.
MOST_LARGE = 100_000
#: Conversation ids written out together for a node's digest.
ID_RANGE = 1 << 16
KEY = ["depth", "key1", "key2"]


def _running(turns: DataFrame, values: dict[str, Column], add, combine, *order: Column) -> DataFrame:
    """``turns`` with running totals of ``values`` over their conversation, and the whole totals as ``all_``.

    Turns are ordered within spans of turn numbers, and the spans' totals
    carry over, so a conversation with most of all turns is spread over tasks.
    """
    turns = turns.withColumns({f"_{name}": value for name, value in values.items()})
    inside = Window.partitionBy("conv_id", "span").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    spans = turns.groupBy("conv_id", "span").agg(*(add(f"_{name}").alias(name) for name in values))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(add(name).over(earlier), F.lit(0)).alias(f"_before_{name}") for name in values]
    before += [add(name).over(whole).alias(f"all_{name}") for name in values]
    joined = turns.select("*", *(add(f"_{name}").over(inside).alias(name) for name in values))
    joined = joined.join(spans.select("conv_id", "span", *before), ["conv_id", "span"])
    joined = joined.withColumns({name: combine(F.col(name), F.col(f"_before_{name}")) for name in values})
    return joined.drop(*(x for name in values for x in (f"_{name}", f"_before_{name}")))


def numbered_turns(turns: DataFrame, *ties: str) -> DataFrame:
    """``turns (conv_id, turn, ...)`` with their ``place`` in the conversation, from 1, and its number of turns as ``all_place``.

    Turns without a number come first.
    """
    span = F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 62)))
    turns = turns.withColumn("span", span).repartition("conv_id", "span")
    return _running(turns, {"place": F.lit(1)}, F.sum, lambda a, b: a + b, F.asc_nulls_first("turn"), *(F.col(c) for c in ties))


def _passages(turns: DataFrame) -> DataFrame:
    """One row per turn: its depth, a 128-bit key of all turns up to it, and the key of those before."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(7), text, role).alias("h2"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    rows = numbered_turns(rows, "role", "h1")
    own = [F.xxhash64(F.lit(i), "place", f"h{i}") for i in (1, 2)]
    keys = dict(zip(("key1", "key2"), own))
    rows = _running(rows, keys, F.bit_xor, lambda a, b: a.bitwiseXOR(b), F.col("place"))
    before = [F.col(f"key{i}").bitwiseXOR(mixed).alias(f"before{i}") for i, mixed in enumerate(own, 1)]
    return rows.select("conv_id", F.col("place").alias("depth"), F.col("all_place").alias("length"), "key1", "key2", *before, "words")


def id_digests(ends: DataFrame) -> DataFrame:
    """Per key of ``ends (depth, key1, key2, conv_id)`` the SHA-256 of its ids in ascending order, joined by commas.

    Ids are written out by ranges first; a digest has to read its text in
    order, so the texts of a key pass through one task, one after another.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    texts = ends.groupBy(*KEY, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(ids.alias("ids"))
    schema = StructType.fromDDL("depth long, key1 long, key2 long, ends_sha256 string")
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            found = []
            for *new, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if new == key:
                    state.update(b",")
                else:
                    if key:
                        found.append([*key, state.hexdigest()])
                    key, state = new, sha256()
                state.update(text.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], schema=types)
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, state.hexdigest())], schema=types)

    ordered = texts.repartition(*KEY).sortWithinPartitions(*KEY, "range")
    return ordered.select(*KEY, "ids").mapInArrow(run, schema)


def _sum_component(rows: dict[str, np.ndarray], values: np.ndarray) -> np.ndarray:
    """Subtree totals of whole components, from the lowest nodes up."""
    order = np.lexsort((rows["conv_id"], rows["depth"]))
    depth, conv, parent = (rows[c][order] for c in ("depth", "conv_id", "parent_conv_id"))
    inner, totals = depth > rows["top_depth"][order], values[order].copy()
    cuts = np.r_[np.flatnonzero(np.r_[True, depth[1:] != depth[:-1]]), len(depth)]
    for i in range(len(cuts) - 2, 0, -1):
        above, level = slice(cuts[i - 1], cuts[i]), np.arange(cuts[i], cuts[i + 1])
        level = level[inner[level]]
        np.add.at(totals, cuts[i - 1] + np.searchsorted(conv[above], parent[level]), totals[level])
    result = np.empty_like(totals)
    result[order] = totals
    return result


def _small_components(nodes: DataFrame, names: list[str]) -> DataFrame:
    """Adds the totals within each component to ``sums``; a component is never cut between batches."""
    columns = ["top_depth", "top", "depth", "conv_id", "parent_conv_id"]
    schema = StructType.fromDDL("depth long, conv_id long, " + ", ".join(f"{n} long" for n in names))
    types = to_arrow_schema(schema)

    def finish(table: pa.Table) -> pa.RecordBatch:
        rows = {c: table.column(c).to_numpy() for c in columns}
        own = np.stack([table.column(n).to_numpy() for n in names], axis=1)
        given = np.stack([table.column(f"sum_{n}").to_numpy() for n in names], axis=1)
        sums = _sum_component(rows, own) + given
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (rows["depth"], rows["conv_id"], *sums.T)], schema=types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            tops = np.stack([batch.column(i).to_numpy() for i in (0, 1)])
            if waiting:
                last = [waiting[-1].column(i)[-1].as_py() for i in (0, 1)]
                tops = np.c_[last, tops]
            changes = np.flatnonzero((tops[:, 1:] != tops[:, :-1]).any(axis=0)) + (0 if waiting else 1)
            if len(changes):
                cut = int(changes[-1])
                yield finish(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting, batch = [], batch.slice(cut)
            waiting.append(batch)
        if waiting:
            yield finish(pa.Table.from_batches(waiting))

    ordered = nodes.repartition("top_depth", "top").sortWithinPartitions("top_depth", "top")
    return ordered.select(*columns, *names, *(f"sum_{n}" for n in names)).mapInArrow(run, schema)


def subtree_totals(nodes: DataFrame, paths: DataFrame, names: list[str]) -> DataFrame:
    """Each node's totals of the columns ``names`` over its subtree: ``(depth, conv_id, *names)``.

    ``nodes`` has ``depth, conv_id, parent_conv_id``, the values, and a
    ``weight`` that is the sum of positive whole numbers over the subtree.
    ``paths (conv_id, depth, node, parent)`` names the node at each depth of
    the conversation that a node is named by; it is only read for components
    too large for one task.
    """
    total = nodes.agg(F.max("weight")).first()[0] or 0
    small = max(SMALL, total // MOST_LARGE)
    sums = [f"sum_{n}" for n in names]
    top = ["top_depth", "top"]
    root = nodes.agg(F.min(F.struct("depth", "conv_id"))).first()[0]
    if root is None:
        return nodes.select("depth", "conv_id", *names)
    nodes = nodes.select("*", F.lit(root.depth).alias("top_depth"), F.lit(root.conv_id).alias("top"), *(F.lit(0).cast("long").alias(s) for s in sums))
    settled, rest, steps = [], [], None
    while True:
        large = nodes.groupBy(*top).agg(F.max("weight").alias("all")).where(F.col("all") > small).checkpoint()
        if large.isEmpty():
            rest.append(nodes)
            break
        parts = nodes.join(F.broadcast(large), top, "left")
        rest.append(parts.where("all IS NULL"))
        parts = parts.where("all IS NOT NULL")
        above = F.col("weight") * 2 >= F.col("all")
        centroids = parts.where(above).groupBy(*top).agg(F.min(F.struct("weight", "depth", "conv_id")).alias("c"))
        parts = parts.join(F.broadcast(centroids), top)
        if steps is None:
            steps = paths.select(F.col("conv_id").alias("_conv"), F.col("depth").alias("_depth"), "node", "parent").checkpoint()
        parts = parts.join(steps, (F.col("conv_id") == F.col("_conv")) & (F.col("_depth") == F.col("c.depth") + 1), "left")
        is_centroid = (F.col("depth") == F.col("c.depth")) & (F.col("conv_id") == F.col("c.conv_id"))
        below = F.coalesce((F.col("depth") > F.col("c.depth")) & (F.col("parent") == F.col("c.conv_id")), F.lit(False))
        parts = parts.select("*", above.alias("above"), is_centroid.alias("is_centroid"), below.alias("below")).checkpoint()
        found = parts.where("below OR is_centroid").groupBy(*top).agg(*(F.sum(n).alias(f"all_{n}") for n in names))
        parts = parts.join(F.broadcast(found), top)
        parts = parts.withColumns({s: F.col(s) + F.when(F.col("above"), F.col(f"all_{n}")).otherwise(0) for s, n in zip(sums, names)})
        settled.append(parts.where("is_centroid").select("depth", "conv_id", *(F.col(s).alias(n) for s, n in zip(sums, names))))
        nodes = parts.where("NOT is_centroid").select(
            "depth", "conv_id", "parent_conv_id", *names,
            F.when(F.col("above"), F.col("weight") - F.col("c.weight")).otherwise(F.col("weight")).alias("weight"),
            F.when(F.col("below"), F.col("c.depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
            F.when(F.col("below"), F.col("node")).otherwise(F.col("top")).alias("top"), *sums,
        )
    within = reduce(DataFrame.unionByName, (r.select(*nodes.columns) for r in rest))
    return reduce(DataFrame.union, [*settled, _small_components(within, names)])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    ``conv_id`` and ``depth`` name the node, ``parent_conv_id`` its parent one
    turn higher.  ``n_convs`` conversations start with it; ``n_children`` and
    ``n_leaves`` count the nodes one turn further and those in the subtree
    without any.  ``saved_tokens`` is the number of words in the subtree that
    needn't be read again, as another conversation has the same beginning.
    ``ends_sha256`` is the digest of the ids of conversations that end here.

    ``conversations (conv_id)`` may add some without turns, which end at the
    root.  Turns without a number come first, turns with the same number are in
    order of their roles and texts' hashes, and repeated rows are turns of their
    own.  A NULL role or text is an empty one.  Rows without a conversation id
    are left out.  An empty table has no nodes; further columns are ignored.
    """
    ensure_checkpoint_folder(turns.sparkSession)
    rows = _passages(turns).checkpoint()
    ids = rows.where("depth = 1").select("conv_id", F.lit(False).alias("turnless"))
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(True)))
        ids = ids.groupBy("conv_id").agg(F.min("turnless").alias("turnless")).checkpoint()
    root, n_convs = ids.agg(F.min("conv_id"), F.count("*")).first()

    zero = F.lit(0).cast("long")
    nodes = rows.groupBy(*KEY).agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
        *(F.min(c).alias(c) for c in ("before1", "before2", "words")),
    ).checkpoint()
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key1").alias("before1"), F.col("key2").alias("before2"), F.col("node").alias("parent"))
    first = nodes.where("depth = 1").withColumn("parent", F.lit(root))
    deeper = nodes.where("depth > 1").join(parents, ["depth", "before1", "before2"])
    top = nodes.where("depth = 1").agg(F.sum("weight").alias("weight")).where(F.lit(root).isNotNull()).select(
        *(zero.alias(c) for c in KEY), F.lit(root).alias("node"), F.lit(n_convs).alias("n_convs"),
        (F.coalesce("weight", zero) + 1).alias("weight"), zero.alias("words"), F.lit(None).cast("long").alias("parent"),
    )
    nodes = first.unionByName(deeper).select(*top.columns).union(top).checkpoint()

    ends = rows.where("depth = length").select(*KEY, "conv_id").union(ids.where("turnless").select(zero, zero, zero, "conv_id"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(id_digests(ends), KEY, "left").join(children, ["depth", "node"], "left").select(
        F.col("node").alias("conv_id"), *KEY, F.col("parent").alias("parent_conv_id"), "n_convs", "weight",
        F.coalesce("n_children", zero).alias("n_children"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    ).checkpoint()
    named = nodes.where("depth > 0").select(*KEY, F.col("conv_id").alias("node"), F.col("parent_conv_id").alias("parent"))
    namesakes = rows.join(named.select(F.col("node").alias("conv_id")).distinct(), "conv_id", "left_semi")
    paths = namesakes.select("conv_id", *KEY).join(named, KEY).select("conv_id", "depth", "node", "parent")
    names = ["n_leaves", "saved_tokens"]
    totals = subtree_totals(nodes.select("depth", "conv_id", "parent_conv_id", "weight", *names), paths, names)
    return nodes.drop(*names).join(totals, ["depth", "conv_id"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *names, "ends_sha256"
    )
