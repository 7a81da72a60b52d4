"""A Merkle manifest of a dataset: one root digest for all rows, and for each row a proof that it is part of them.

The rows of a group are the leaves of a tree, and the groups' roots are the leaves of a last tree. Two neighbours make one
node above them, and the last of an odd number goes up alone. A node's digest is the SHA-256 of those below it.

The levels are stored as node rows, each linked to its parent. One row spans up to eight levels: it keeps what stands
beside its way up to the parent, so a tree of a billion leaves is climbed in four steps. A recursive query
climbs from all leaves at once. It looks up the parents, appends the siblings and folds the digests with them until no
parent is left. A row whose values have changed folds to another root.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.exchange import batch
from nimbus.session import job_folder

#: Levels that one node row spans.
SPAN = 8
#: The tree over the groups' roots; groups begin with "=", or are empty for null.
FOREST = "^"
STEPS = pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())]))
NODES = "node string, parent string, steps array<struct<left: binary, right: binary>>, above string, tree string, place long, n long, doc_id long, leaf string, claimed string"

CLIMB = """
WITH RECURSIVE climb(doc_id, leaf, parent, subroot, root, folded, proof) AS (
  SELECT doc_id, leaf, parent, cast(null AS string), cast(null AS string),
    aggregate(steps, claimed, (d, s) -> sha2(concat(lower(hex(s.left)), d, lower(hex(s.right))), 256)),
    aggregate(steps, X'', (p, s) -> concat(p, s.left, s.right))
  FROM {leaves}
  UNION ALL
  SELECT c.doc_id, c.leaf, n.parent, coalesce(c.subroot, n.leaf), if(n.parent IS NULL, n.above, null),
    aggregate(n.steps, c.folded, (d, s) -> sha2(concat(lower(hex(s.left)), d, lower(hex(s.right))), 256)),
    concat(c.proof, aggregate(n.steps, X'', (p, s) -> concat(p, s.left, s.right)))
  FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT doc_id, leaf, subroot, root, sha2(lower(hex(proof)), 256) AS proof_sha256, folded AS folded_root, folded = root AS verified
FROM climb WHERE root IS NOT NULL
"""


def digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values in lowercase hex: each as its length in UTF-8 bytes, a colon and the value; null as a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """The rows with their place in their tree, from 0 in the given order, and the tree's number of rows, n.

    They are sorted over all tasks and written. Each task's rows are then numbered from where the tasks before it
    ended, so a tree of any size is spread over many tasks.
    """
    rows.orderBy("tree", *[F.asc_nulls_first(c) for c in order]).withColumn("id", F.monotonically_increasing_id()).write.parquet(folder)
    written = rows.sparkSession.read.parquet(folder).withColumn("task", F.shiftright("id", 33))
    counts = written.groupBy("task", "tree").agg(F.count("*").alias("own"), F.min("id").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("own").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("task", "tree", (before - F.col("first")).alias("shift"), F.sum("own").over(tree).alias("n"))
    return written.join(starts, ["task", "tree"]).withColumn("place", F.col("id") + F.col("shift")).drop("id", "task", "shift")


def ascend(nodes: list[str], levels: int) -> tuple[list[list[dict[str, bytes]]], str]:
    """For each node what stands left and right of its way up, level by level, and the digest above all of them."""
    steps: list[list[dict[str, bytes]]] = [[] for _ in nodes]
    for level in range(levels):
        raw = [bytes.fromhex(n) for n in nodes]
        for k, own in enumerate(steps):
            at = k >> level
            own.append({"left": raw[at - 1] if at & 1 else b"", "right": b"" if at & 1 or at + 1 == len(raw) else raw[at + 1]})
        nodes = [hashlib.sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
    return steps, nodes[0]


def _span(number: int):
    """Node rows for neighbouring nodes, of which each task gets whole blocks in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in b.to_pylist())
        for (tree, block), members in itertools.groupby(rows, key=lambda r: (r["tree"], r["place"] >> SPAN)):
            own = list(members)
            n, count = own[0]["n"], len(own)
            steps, above = ascend([r["leaf"] for r in own], min(SPAN, (n - 1).bit_length()))
            last = n <= 1 << SPAN
            parent = f"{number + 1}/{block}{tree}" if not last else None if tree == FOREST else f"root{tree}"
            node = [f"{number}/{r['place']}{tree}" if tree != FOREST or number else f"root{r['group']}" for r in own]
            yield batch({
                "node": (node, pa.string()), "parent": ([parent] * count, pa.string()), "steps": (steps, STEPS),
                # Of inner nodes the first names the one above, from which the next level is made.
                "above": ([above] * count if last and tree == FOREST else [above] + [None] * (count - 1), pa.string()),
                "tree": ([tree] * count, pa.string()), "place": ([r["place"] for r in own], pa.int64()), "n": ([n] * count, pa.int64()),
                "doc_id": ([r["doc_id"] for r in own], pa.int64()), "leaf": ([r["leaf"] for r in own], pa.string()), "claimed": ([r["claimed"] for r in own], pa.string()),
            })
    return run


def _built(rows: DataFrame, folder: str) -> list[str]:
    """Write the node rows above placed rows, a folder for each span, and name the folders."""
    folders: list[str] = []
    none = [F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("claimed"), F.lit(None).cast("string").alias("group")]
    while True:
        folders.append(f"{folder}-{len(folders)}")
        block = F.shiftright("place", SPAN)
        rows.repartition("tree", block).sortWithinPartitions("tree", "place").mapInArrow(_span(len(folders) - 1), NODES).write.parquet(folders[-1])
        left = rows.sparkSession.read.parquet(folders[-1]).where(f"above is not null and n > {1 << SPAN}")
        if left.isEmpty():
            return folders
        rows = left.select("tree", block.alias("place"), F.ceil(F.col("n") / (1 << SPAN)).alias("n"), F.col("above").alias("leaf"), *none)


def prove_rows(docs: DataFrame, leaf: Column, group: str = "lang", claimed: Column | None = None) -> DataFrame:
    """Build the manifest of a dataset, and prove each of its rows against it.

    leaf is each row's digest. Rows are ordered by doc_id within their group (null is a group of its own, the first), rows with
    the same doc_id by digest. claimed is the digest that somebody presents for the row, for instance that of a copy; by default its own.
    Other columns are ignored.

    Returns once for each row doc_id, leaf, subroot (its group's root), root, proof_sha256 (the digest of its siblings
    up to the root), folded_root (what the claimed digest and the siblings lead to) and verified (whether that is the root).
    A dataset without rows has no root and gives no rows.
    """
    spark, folder = docs.sparkSession, job_folder(docs.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), leaf.alias("leaf"), (leaf if claimed is None else claimed).alias("claimed"), tree)
    leaves, *inner = _built(_placed(rows, ["doc_id", "leaf"], f"{folder}/rows").withColumn("group", F.lit(None).cast("string")), f"{folder}/group")
    roots = spark.read.parquet(leaves, *inner).where(f"above is not null and n <= {1 << SPAN}")
    roots = roots.select(F.lit(FOREST).alias("tree"), F.col("tree").alias("group"), F.col("above").alias("leaf"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("claimed"))
    forest = _built(_placed(roots, ["group"], f"{folder}/roots"), f"{folder}/forest")
    nodes = spark.read.parquet(*inner, *forest).select("node", "parent", "steps", "above", F.when(F.col("node").startswith("root"), F.col("leaf")).alias("leaf"))
    # A climb passes a row for each leaf and step, more than Spark lets recursive queries return unless told.
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        spark.sql(CLIMB, leaves=spark.read.parquet(leaves), nodes=nodes).write.parquet(f"{folder}/proofs")
    finally:
        spark.conf.set(limit, before)
    return spark.read.parquet(f"{folder}/proofs")
