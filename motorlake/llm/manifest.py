"""A Merkle tree over a dataset: one digest for all rows, and a short proof for each.

Rows are the leaves of a binary tree per group, and the groups' roots are the
leaves of one more tree.  A node is the SHA-256 of its children's digests as
hex text; a last child without a neighbour is hashed alone.

Each tree is an append log in postorder: a node is written as soon as the last
leaf below it is.  Builders take aligned segments of :data:`SEGMENT` leaves, so
they work side by side, and the roots of the segments are the leaves of the
next ones.  Where a node stands in its segment's log follows from the sizes of
the subtrees before it, so a proof reads its siblings by position, without a
search and without links between nodes.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.llm.components import ensure_checkpoint_folder

#: Levels of a segment.
LEVELS = 12
#: Leaves of a segment.
SEGMENT = 1 << LEVELS


def record_digest(*columns: Column) -> Column:
    """The SHA-256 of a row's values, each as its UTF-8 byte count, a colon and its text; NULL is ``-``."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def position(level: int, index: int, leaves: int) -> int:
    """Where the log of a tree with so many leaves holds a node.

    ``s`` leaves before the node's subtree have completed ``2s - (ones in s)``
    nodes.  The node itself comes last in its subtree.
    """
    start = index << level
    below = min(1 << level, leaves - start)
    size = 2 * below - 1 if below == 1 << level else sum(-(-below >> j) for j in range(level + 1))
    return 2 * start - start.bit_count() + size - 1


def write_log(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes of a tree over ``leaves`` in the order in which they are completed."""
    log: list[str] = []
    for done, leaf in enumerate(leaves, 1):
        log.append(leaf)
        level = 0
        while level < height and done % (2 << level) == 0:
            log.append(digest(log[-(2 << level)] + log[-1]))
            level += 1
    for level in range(height):
        if len(leaves) % (2 << level):  # the last node above is incomplete
            last = -(-len(leaves) >> level) - 1
            left = log[position(level, last - 1, len(leaves))] if last % 2 else ""
            log.append(digest(left + log[position(level, last, len(leaves))]))
    return log


def read_proofs(log: Sequence[str], leaves: int, height: int) -> list[list[str]]:
    """For each leaf the siblings on its way up: ``<`` or ``>`` for the side and the digest, empty without one."""
    steps = []
    for level in range(height):
        width = -(-leaves >> level)
        nodes = [log[position(level, i, leaves)] for i in range(width)]
        steps.append([("<" + nodes[i - 1]) if i % 2 else (">" + nodes[i + 1]) if i + 1 < width else "" for i in range(width)])
    return [[steps[level][leaf >> level] for level in range(height)] for leaf in range(leaves)]


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(
            F.when(step.startswith("<"), F.concat(F.substr(step, F.lit(2)), node)).otherwise(F.concat(node, F.substr(step, F.lit(2)))),
            256,
        ),
    )


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, from 0, and the tree's number of ``leaves``.

    Rows are sorted in ranges, so a tree with most of all rows is spread over
    many tasks; only the number of rows per range is added up in order.
    """
    ordered = rows.checkpoint().repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33)).checkpoint()
    ranges = ordered.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("tree", "range", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("leaves"))
    place = F.col("at") - F.col("first") + F.col("before")
    return ordered.join(ranges, ["tree", "range"]).withColumn("place", place).drop("at", "range", "first", "before")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Layers of written segments from ``nodes (tree, place, leaves, digest, ...)`` up, and the ``top`` of each tree."""
    log = F.udf(write_log, "array<string>", useArrow=True)
    layers = []
    while True:
        carried = [c for c in nodes.columns if c not in ("tree", "place", "leaves", "digest")]
        rows = nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("segment")).agg(
            F.first("leaves").alias("leaves"), F.sort_array(F.collect_list(F.struct("place", "digest", *carried))).alias("rows")
        )
        height = F.least(F.lit(LEVELS), F.length(F.bin(F.col("leaves") - 1)) * (F.col("leaves") > 1).cast("int"))
        rows = rows.withColumn("height", height).withColumn("log", log(F.col("rows.digest"), "height")).checkpoint()
        layers.append(rows)
        tops = rows.select("tree", F.col("segment").alias("place"), F.element_at("log", -1).alias("digest"), "leaves")
        if rows.where(F.col("leaves") > SEGMENT).isEmpty():
            return layers, tops.select("tree", F.col("digest").alias("top"))
        nodes = tops.withColumn("leaves", F.ceil(F.col("leaves") / SEGMENT))


def _descend(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf of the lowest layer with its ``proof``, from that of its tree's top in ``above (tree, proof, ...)``."""
    proofs = F.udf(read_proofs, "array<array<string>>", useArrow=True)
    above = above.withColumn("segment", F.lit(0).cast("long"))
    given = [c for c in above.columns if c not in ("tree", "segment", "proof")]
    for rows in reversed(layers):
        steps = proofs("log", F.size("rows"), "height").alias("steps")
        joined = rows.select("tree", "segment", "rows", steps).join(above, ["tree", "segment"])
        each = joined.select("tree", "proof", *given, F.explode(F.arrays_zip("rows", "steps")).alias("leaf"))
        above = each.select(
            "tree", F.col("leaf.rows.place").alias("segment"), "leaf.rows", F.concat("leaf.steps", "proof").alias("proof"), *given
        )
        if rows is not layers[0]:
            above = above.drop("rows")
    return above


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group_column: str = "lang",
    id_column: str = "doc_id",
    received: Column | None = None,
) -> DataFrame:
    """Each row's ``leaf``, its group's ``subroot``, the ``root`` of all rows, and its ``proof``.

    A leaf is the digest of ``columns``.  Groups are in binary order, NULL
    first, and so are the ids in a group; rows with equal ids follow their
    digests, so repeated rows are leaves of their own.  ``received`` is the
    digest of another copy of the row, which is passed on for checking.  An
    empty table has no leaves and gives no rows; other columns are ignored.
    """
    ensure_checkpoint_folder(docs.sparkSession)
    leaf = record_digest(*(F.col(f"`{c}`") for c in columns))
    other = F.lit(None).cast("string") if received is None else received
    leaves = docs.select(
        F.struct(F.col(f"`{group_column}`").alias("of")).alias("tree"), F.col(f"`{id_column}`").alias("id"), leaf.alias("digest"), other.alias("received")
    )
    layers, subroots = _climb(_numbered(leaves, "id", "digest"))
    groups = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), F.col("top").alias("digest"))
    upper, root = _climb(_numbered(groups, "group"))
    no_steps = F.array().cast("array<string>")
    tops = _descend(upper, root.select("tree", F.col("top").alias("root"), no_steps.alias("proof")))
    tops = tops.select(F.col("rows.group").alias("tree"), F.col("rows.digest").alias("subroot"), "root", "proof")
    return _descend(layers, tops).select(
        F.col("rows.id").alias(id_column), F.col("rows.digest").alias("leaf"), "subroot", "root", "proof", F.col("rows.received").alias("received")
    )


def manifest_report(manifest: DataFrame) -> DataFrame:
    """Checks received rows against a manifest: ``folded_root`` is where the received digest, or else the leaf, leads.

    ``proof_sha256`` is the digest of the proof's siblings one after another.
    """
    siblings = F.array_join(F.transform("proof", lambda step: F.substr(step, F.lit(2))), "")
    fields = [c for c in manifest.columns if c not in ("proof", "received")]
    folded = folded_root(F.coalesce("received", "leaf"), F.col("proof"))
    report = manifest.select(*(F.col(f"`{c}`") for c in fields), F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return report.withColumn("verified", F.col("folded_root") == F.col("root"))
