"""A manifest that proves what a dataset held: a hash tree over its documents.

Every document is a leaf, every language a tree, and the roots of the languages
are the leaves of one more tree, whose root stands for the whole dataset.

A node is labelled with the interval of leaf ranks that it covers. Intervals
nest, so an ancestor of a node is whatever covers its interval on a higher
level, and the node's siblings cover what its parent's interval has left of it
and right of it. Each level is joined with the next one by the bucket of
``FANOUT`` intervals that a parent covers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ROW_BITS = 33


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(fields: tuple[str, ...] = FIELDS) -> Column:
    """The hash of a row: each field with its length ahead, so that no two rows are written alike."""
    text = [F.col(name).cast("string") for name in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text))


def ranked(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``root_at``, a number of their tree, its ``size``, and the interval from ``low`` to ``high``.

    Rows are sorted in ranges. A row's rank is its place in its range plus the
    rows of all ranges before, so a tree with most of the rows needs no task of
    its own.
    """
    in_order = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = stored(in_order.withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", ROW_BITS)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("before"))
    numbered = placed.withColumn("part", part).join(starts, "part").withColumn("at", F.col("before") + F.col("place").bitwiseAND((1 << ROW_BITS) - 1))
    trees = numbered.groupBy(F.col(tree).alias("named")).agg(F.min("at").alias("root_at"), F.count(F.lit(1)).alias("size"))
    low = F.col("at") - F.col("root_at")
    joined = numbered.join(trees, F.col(tree).eqNullSafe(F.col("named")))
    return joined.select(*rows.columns, "root_at", "size", low.alias("low"), (low + 1).alias("high"))


def bucket(width: int) -> Column:
    return F.expr(f"low div {width}").alias("bucket")


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The levels above ``leaves``: nodes with their interval, hash and ``children``; a tree ends with its lone node."""
    largest, width, nodes, levels = leaves.agg(F.max("size")).first()[0] or 0, 1, leaves, []
    while width < largest:
        below = nodes.where(F.col("size") > width)
        width *= FANOUT
        members = F.sort_array(F.collect_list(F.struct("low", "high", "hash")))
        parents = below.groupBy("root_at", "size", bucket(width)).agg(members.alias("children"))
        joined = F.array_join(F.col("children.hash"), "")
        nodes = parents.select("root_at", "size", F.col("children")[0]["low"].alias("low"), F.array_max("children.high").alias("high"), F.sha2(joined, 256).alias("hash"), "children")
        nodes = stored(nodes, "tree-level")
        levels.append(nodes)
    return levels


def with_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``leaves`` with ``path``: from the leaf up, what stands left and right of the node among its siblings."""
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    above = None
    for depth in range(len(levels), -1, -1):
        nodes = leaves if depth == 0 else levels[depth - 1]
        if above is None:
            above = nodes.withColumn("path", nothing)
            continue
        width = FANOUT ** (depth + 1)
        parent = above.select("root_at", bucket(width), F.col("low").alias("from"), F.col("high").alias("to"), F.col("children").alias("covered"), F.col("path").alias("further"))
        covers = (F.col("from") <= F.col("low")) & (F.col("high") <= F.col("to"))
        joined = nodes.withColumn("bucket", bucket(width)).join(parent, ["root_at", "bucket"], "left").where(F.col("from").isNull() | covers)
        beside = lambda other: F.array_join(F.transform(F.filter("covered", other), lambda c: c["hash"]), "")
        own = F.struct(beside(lambda c: c["high"] <= F.col("low")).alias("left"), beside(lambda c: c["low"] >= F.col("high")).alias("right"))
        path = F.when(F.col("from").isNull(), nothing).otherwise(F.concat(F.array(own), "further"))
        above = joined.select(*nodes.columns, path.alias("path"))
    return above


@dataclass
class Manifest:
    """The stored levels of all language trees, what stands above each of them, and the hash of the dataset."""

    leaves: DataFrame
    levels: list[DataFrame]
    above: DataFrame
    root: str | None

    def proofs(self, leaves: DataFrame | None = None) -> DataFrame:
        """``leaves`` (default: all) with ``subroot``, ``root`` and the ``path`` of siblings up to the root."""
        leaves = self.leaves if leaves is None else leaves
        found = with_paths(leaves, self.levels).join(self.above, "root_at")
        return found.select(*leaves.columns, "subroot", F.lit(self.root).alias("root"), F.concat("path", "further").alias("path"))


def manifest(docs: DataFrame) -> Manifest:
    """The manifest of ``docs``, which has the columns ``FIELDS``; its leaves have ``doc_id``, ``lang`` and ``hash``.

    Rows of a language are ordered by ``doc_id``, null first and equal ids by
    their hash, and language trees by language, null first. The root is the
    same for any partitioning, and null without rows. Null fields and empty
    ones hash differently. Other columns are ignored.
    """
    leaves = stored(ranked(docs.select("doc_id", "lang", leaf_hash().alias("hash")), "lang", ["doc_id", "hash"]), "leaves")
    levels = grow(leaves)
    roots = [nodes.where("low = 0 and high = size").select("root_at", "hash") for nodes in (leaves, *levels)]
    languages = reduce(DataFrame.union, roots).join(leaves.select("root_at", "lang").distinct(), "root_at")
    subroots = stored(ranked(languages.select("lang", "hash", F.col("root_at").alias("of"), F.lit(0).alias("all")), "all", ["lang"]), "subroots")
    upper = grow(subroots)
    root = (upper[-1] if upper else subroots).first()
    above = with_paths(subroots, upper).select(F.col("of").alias("root_at"), F.col("hash").alias("subroot"), F.col("path").alias("further"))
    return Manifest(leaves, levels, above, root and root.hash)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda below, beside: digest(beside["left"], below, beside["right"]))


def siblings(path: Column) -> Column:
    """All siblings on a path as one text, from the leaf up."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def verify(recorded: Manifest, docs: DataFrame) -> DataFrame:
    """The :meth:`Manifest.proofs` of all leaves with ``folded_root`` and ``verified``, as ``docs`` are now.

    ``folded_root`` is what the document's present hash and its recorded
    siblings lead to. A document is looked up by ``doc_id``. Where rows repeat
    one, a recorded row that is still there counts as itself, any other as the
    smallest hash under its id. Documents that are gone have a null
    ``folded_root``.
    """
    now = stored(docs.select(F.col("doc_id").alias("id"), leaf_hash().alias("now")).distinct(), "present-leaves")
    least = now.groupBy("id").agg(F.min("now").alias("least"))
    leaves = recorded.leaves
    found = leaves.join(now, leaves.doc_id.eqNullSafe(now.id) & (leaves.hash == now.now), "left").drop("id")
    found = found.join(least, found.doc_id.eqNullSafe(least.id), "left").select(*leaves.columns, F.coalesce("now", "least").alias("now"))
    proofs = recorded.proofs(found).withColumn("folded_root", folded(F.col("now"), F.col("path")))
    return proofs.drop("now").withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
