"""Build a Merkle manifest of a dataset, with an inclusion proof for every document.

Each source's documents are the leaves of a tree whose root is the source's *subroot*. The subroots
are in turn the leaves of a top-level tree, which gives the dataset *root*. Each level is built by
one aggregation over small groups of consecutive nodes, so no source is collected in one place.

Proofs are computed by pointer jumping (Wyllie, 1979). Every node starts with a parent pointer and
its sibling hashes. A self-join appends the ancestor's path and adopts its pointer, which doubles
the distance covered, so a depth of ``d`` takes ``log2(d)`` joins. Each iteration keeps only the
levels that a leaf's pointer can still reach, so the number of internal nodes shrinks quickly.

All digests are lowercase hexadecimal SHA-256 strings, and are hashed in that text form.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.llm.rows import doc_id
from widelogit.plans.layout import union_all
from widelogit.plans.lookup import skew_join
from widelogit.plans.windows import running_totals
from widelogit.storage.scratch import RollingCheckpoints, ScratchTable, materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Statuses that ``verify`` assigns to manifest rows.
INTACT = "intact"
CHANGED = "changed"
MISSING = "missing"


class _Forest(NamedTuple):
    """A set of Merkle trees built together."""

    # One row per non-root node: ``node``, ``digest``, ``doc_id``, its parent ``up``, and ``path``.
    steps: DataFrame
    # One row per tree: the root ``node``, its ``digest``, and its ``doc_id`` if it is a leaf.
    tops: DataFrame
    height: int


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, each encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = [F.col(name).cast("string") for name in fields]
    encoded = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256)


def build_manifest(
    documents: DataFrame, fields: Sequence[str] = FIELDS, arity: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row.

    Leaves are sorted by id within a source, and sources are sorted bytewise. Each group of
    ``arity`` consecutive nodes, including a shorter final group, is hashed into a parent until one
    node remains. A proof has one step per level, holding the sibling hashes ``before`` and
    ``after`` the node as raw bytes.

    Null ids and the null source sort first, and ties on id are broken by leaf hash. Duplicate rows
    get separate leaves. Texts are hashed in full regardless of length. Empty input returns no rows.
    """
    if arity < 2:
        raise ValueError("a node must have room for at least two children")
    source = F.col("source").cast("string")
    leaves = documents.select(
        _tree_key(source, False), doc_id(), leaf_digest(fields).alias("digest")
    )
    source_trees = _build_forest(
        _index_leaves(materialize(leaves), ["doc_id", "digest"]), arity
    )

    # Link each subroot to its leaf in the top-level tree with an empty path (no siblings).
    subroots = source_trees.tops.select(
        _tree_key(F.lit(None), True), "digest", F.col("node").alias("below")
    )
    subroots = materialize(_index_leaves(subroots, ["below.tree.source"]))
    top_tree = _build_forest(
        subroots.withColumn("doc_id", F.lit(None).cast("long")), arity
    )
    links = subroots.select(
        F.col("below").alias("node"), _node_key(0, F.col("index")).alias("up")
    )
    links = source_trees.tops.join(links, "node").withColumn("path", F.array())

    steps = union_all([source_trees.steps, links, top_tree.steps])
    proofs = _resolve_root_paths(steps, source_trees.height + 1 + top_tree.height)
    root = next((row.digest for row in top_tree.tops.collect()), None)
    subroot_by_tree = source_trees.tops.select(
        "node.tree", F.col("digest").alias("subroot")
    )
    proofs = proofs.select("node.tree", "doc_id", "digest", "path")
    return skew_join(proofs, subroot_by_tree, "tree").select(
        "doc_id",
        "tree.source",
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root).cast("string").alias("root"),
        F.col("path").alias("proof"),
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf hash and its proof. Return null for a null leaf."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return F.sha2(
            F.concat(_to_hex(step["before"]), digest, _to_hex(step["after"])), 256
        )

    return F.aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    siblings = F.transform(
        proof, lambda step: _to_hex(F.concat(step["before"], step["after"]))
    )
    return F.sha2(F.array_join(siblings, ""), 256)


def verify(
    documents: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify each manifest row, adding ``status``, ``folded_root`` and ``verified`` columns.

    A row is verified if its rehashed document and its proof reproduce the root, so a corrupted
    proof also fails. Rows are matched to documents by leaf hash, falling back to an unlisted
    document with the same id (the one with the smallest leaf hash if there are several). An
    unmatched row is reported as missing, with a null ``folded_root``. Proofs only show inclusion;
    use ``diff_manifest`` to also detect added rows.
    """
    actual = documents.select(doc_id(), leaf_digest(fields).alias("leaf"))
    expected = manifest.select("doc_id", "leaf", F.lit(True).alias("listed"))
    leaves = union_all([actual.withColumn("listed", F.lit(False)), expected])
    leaves = leaves.groupBy(F.struct("doc_id").alias("id"), "leaf")
    leaves = leaves.agg(
        F.bool_and("listed").alias("lost"), (~F.bool_or("listed")).alias("new")
    )
    unmatched = materialize(leaves.filter(F.col("lost") | F.col("new")))

    replacements = (
        unmatched.filter("new").groupBy("id").agg(F.min("leaf").alias("found"))
    )
    mismatches = unmatched.filter("lost").join(replacements, "id", "left")
    status = F.when(F.isnull("found"), MISSING).otherwise(CHANGED).alias("status")
    mismatches = mismatches.select("leaf", F.struct(status, "found").alias("_fate"))
    actual_leaf = F.when(F.isnull("_fate"), F.col("leaf")).otherwise(
        F.col("_fate.found")
    )
    return (
        skew_join(manifest, mismatches, "leaf", "left")
        .withColumn("status", F.coalesce("_fate.status", F.lit(INTACT)))
        .withColumn("folded_root", compute_root_from_proof(actual_leaf, F.col("proof")))
        .withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )
        .drop("_fate")
    )


def diff_manifest(
    documents: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each ``doc_id`` and ``leaf`` whose ``present`` and ``listed`` counts differ.

    Unlike inclusion proofs, this detects added rows and added or removed duplicates. A changed
    document produces two rows, one for its old leaf and one for its new leaf. The result is empty
    if and only if the documents match the manifest, ignoring order. Either input may be empty, and
    ids may be null.
    """
    actual = documents.select(doc_id(), leaf_digest(fields).alias("leaf"))
    expected = manifest.select("doc_id", "leaf", F.lit(True).alias("is_listed"))
    dfs = [actual.withColumn("is_listed", F.lit(False)), expected]
    is_listed = F.col("is_listed")
    counts = F.count_if(is_listed).alias("listed"), F.count_if(~is_listed).alias(
        "present"
    )
    return (
        union_all(dfs)
        .groupBy("doc_id", "leaf")
        .agg(*counts)
        .filter("listed <> present")
    )


def _tree_key(source: Column, is_top: bool) -> Column:
    """Build a tree's join key. Wrapping the source in a struct makes the join null-safe."""
    fields = F.lit(is_top).alias("is_top"), source.cast("string").alias("source")
    return F.struct(*fields).alias("tree")


def _node_key(level: int, index: Column) -> Column:
    return F.struct("tree", F.lit(level).alias("level"), index.alias("index"))


def _to_hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _index_leaves(leaves: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each leaf's ``index`` within its tree and the tree's leaf count as ``width``."""
    ranked = running_totals(leaves, ["tree"], order_by, {"n": F.lit(1)})
    return ranked.selectExpr(
        *leaves.columns, "running_n - 1 AS index", "total_n AS width"
    )


def _build_forest(leaves: DataFrame, arity: int) -> _Forest:
    """Build all trees bottom-up from their indexed leaves, one level at a time."""
    table = ScratchTable(leaves, measures=[F.zeroifnull(F.max("width")).alias("width")])
    nodes = table.rows
    max_width = table.measured.width
    height = 0
    # Start with an empty level so that the steps have a schema even if every tree is a single leaf.
    steps = [_steps(_build_parent_level(nodes.limit(0), arity), 0, arity)]
    roots = []
    while True:
        root_key = _node_key(height, F.col("index")).alias("node")
        roots.append(
            nodes.filter(F.col("width") == 1).select(root_key, "digest", "doc_id")
        )
        if max_width <= 1:
            return _Forest(union_all(steps), materialize(union_all(roots)), height)
        nodes = materialize(
            _build_parent_level(nodes.filter(F.col("width") > 1), arity)
        )
        steps.append(_steps(nodes, height, arity))
        max_width = -(-max_width // arity)
        height = height + 1


def _build_parent_level(nodes: DataFrame, arity: int) -> DataFrame:
    """Aggregate nodes into their parents, keeping each parent's ``children``."""
    index = F.expr(f"index div {arity}")
    width = F.expr(f"(width + {arity - 1}) div {arity}")
    children = F.sort_array(F.collect_list(F.struct("index", "digest", "doc_id")))
    sibling_groups = nodes.groupBy("tree", index.alias("index"), width.alias("width"))
    digest = F.sha2(F.array_join("children.digest", ""), 256)
    parents = sibling_groups.agg(children.alias("children"))
    return parents.withColumns({"digest": digest, "doc_id": F.lit(None).cast("long")})


def _steps(parents: DataFrame, level: int, arity: int) -> DataFrame:
    """Explode parents into their children at ``level``, each with a one-step proof ``path``."""

    def slice_siblings(offset: Column, count: Column) -> Column:
        return F.unhex(F.array_join(F.slice("children.digest", offset + 1, count), ""))

    position = F.col("place")
    before = slice_siblings(F.lit(0), position)
    after = slice_siblings(position + 1, F.lit(arity))
    return parents.select("*", F.posexplode("children").alias("place", "child")).select(
        _node_key(level, F.col("index") * arity + position).alias("node"),
        "child.digest",
        "child.doc_id",
        _node_key(level + 1, F.col("index")).alias("up"),
        F.array(F.struct(before.alias("before"), after.alias("after"))).alias("path"),
    )


def _resolve_root_paths(steps: DataFrame, depth: int) -> DataFrame:
    """Return each document leaf with its full ``path`` to the root, at most ``depth`` steps away.

    The root has no row, so a pointer that reaches it has no join match and is left unchanged. The
    join is salted because ancestors near the root are hot keys, referenced by many of the nodes.
    """
    level = F.col("node.level")
    is_top = F.col("node.tree.is_top")
    checkpoints, distance = RollingCheckpoints(), 1
    while distance < depth:
        distance *= 2
        ancestors = steps.filter(is_top | (level > 0))
        ancestors = ancestors.select(
            F.col("node").alias("up"), F.struct("up", "path").alias("far")
        )
        is_needed = (
            (is_top | (level % distance == 0))
            if distance < depth
            else ~is_top & (level == 0)
        )
        updates = {
            "up": F.coalesce("far.up", "up"),
            "path": F.concat("path", F.coalesce("far.path", F.array())),
        }
        joined = skew_join(steps.filter(is_needed), ancestors, "up", "left")
        steps = checkpoints.save(joined.withColumns(updates).drop("far"))
    return steps
