"""A Merkle manifest of documents: one hash per document, per language and for the whole table, with proofs.

The hashes of a language's documents, in order, are hashed in runs of eight until one is left; the languages' hashes
make the top of the tree in the same way. Every run is stored as a row that links to the run its hash belongs to. A
recursive query climbs these links from every document to the root: at each run it appends the siblings to the proof
and folds the document's present hash with them. The documents of one run climb together, as they share all siblings
above it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.operators.numbering import number_rows
from brickyard.session import checkpoint_counted, materialize, scratch_path, shuffle_partitions

FANOUT = 8
HASH_CHARS = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TASK_ROWS = 1 << 17
BROADCAST_TREES = 200_000  # one row of some 200 bytes for each language
TOP = "top"  # the tree above the languages; languages are named '' for NULL, else '=' and their text

# Each step replaces the hash at `slot` in the run's members by the folded one.
CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT start, folded, '' AS above, tree, level, run, slot FROM {{starts}}
    UNION ALL
    SELECT c.start,
        transform(c.folded, h -> sha2(concat(left(r.members, {HASH_CHARS} * c.slot), h, substring(r.members, {HASH_CHARS} * (c.slot + 1) + 1)), 256)),
        concat(c.above, left(r.members, {HASH_CHARS} * c.slot), substring(r.members, {HASH_CHARS} * (c.slot + 1) + 1)),
        r.up_tree, r.up_level, r.up_run, r.up_slot
    FROM climb c JOIN {{runs}} r ON c.tree = r.tree AND c.level = r.level AND c.run = r.run
)
SELECT start, folded, above FROM climb WHERE tree IS NULL
"""


def leaf_hash(text: Column) -> Column:
    """Hash of a document's fields: each as its UTF-8 length, a colon and its value, or '-' when NULL."""
    value = lambda c: text if c == "text" else F.col(c).cast("string")
    part = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*[part(value(c)) for c in FIELDS]), 256)


def leaves(docs: DataFrame, changed: Column) -> DataFrame:
    """doc_id, tree, leaf, and `present`: the leaf after A-Z were lower-cased in the texts that `changed` picks."""
    lowered = F.when(F.coalesce(changed, F.lit(False)), leaf_hash(F.translate("text", ASCII_UPPER, ASCII_LOWER)))
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    return docs.select("doc_id", tree.alias("tree"), leaf_hash(F.col("text")).alias("leaf"), lowered.alias("present")).withColumn("present", F.coalesce("present", "leaf"))


def place(tree: Column, level: Column, pos: Column) -> Column:
    """The run that holds node number `pos` of a level, and the node's slot there."""
    run = F.floor(pos / FANOUT).cast("long")
    return F.struct(tree.alias("tree"), level.alias("level"), run.alias("run"), (pos % FANOUT).cast("int").alias("slot"))


def link(runs: DataFrame, languages: DataFrame | None = None) -> DataFrame:
    """Runs with the place of their own hash one level up; a language's last run links to the language's entry."""
    if languages is not None:
        runs = runs.join(languages.select("tree", "entry"), "tree").withColumn("up", F.coalesce("up", "entry"))
    up = [F.col(f"up.{c}").alias(f"up_{c}") for c in ("tree", "level", "run", "slot")]
    return runs.select("tree", "level", "run", "members", *up)


def no_runs(docs: DataFrame) -> DataFrame:
    """The schema of linked runs, for tables too small to have any."""
    return docs.sparkSession.createDataFrame([], "tree string, level int, run long, members string, up_tree string, up_level int, up_run long, up_slot int")


def few_tasks(df: DataFrame, rows: int) -> DataFrame:
    """No more partitions than `rows` rows need: the upper levels of a tree are small."""
    return df.coalesce(max(1, math.ceil(rows / TASK_ROWS)))


def build_runs(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame]:
    """All runs of some trees, level by level, and each tree's last hash, from nodes (tree, pos, hash, size).

    `size` is the number of nodes on the tree's level. A run has its tree, level and number, its members' hashes as one
    text, and the place of its own hash one level up, which is NULL for the last one.
    """
    levels, lasts = [], []
    nodes, more = checkpoint_counted(nodes, F.col("size") > 1)
    while True:
        lasts.append(nodes.where("size = 1").select("tree", F.col("hash").alias("last")))
        if not more:
            return levels, reduce(DataFrame.union, lasts)
        members = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "hash"))), lambda x: x["hash"]), "")
        runs = few_tasks(nodes, more).where("size > 1").groupBy("tree", F.expr(f"pos div {FANOUT}").alias("run")).agg(members.alias("members"), F.first("size").alias("size"))
        runs = runs.withColumns({"hash": F.sha2("members", 256), "above": F.ceil(F.col("size") / FANOUT)})
        runs, more = checkpoint_counted(few_tasks(runs, more), F.col("above") > 1)
        up = F.when(F.col("above") > 1, place(F.col("tree"), F.lit(level + 1), F.col("run")))
        levels.append(runs.select("tree", F.lit(level).alias("level"), "run", "members", up.alias("up")))
        nodes, level = runs.select("tree", F.col("run").alias("pos"), "hash", F.col("above").alias("size")), level + 1


def stored_climb(starts: DataFrame, runs: DataFrame) -> DataFrame:
    """start, folded and `above` for every start at the root, written to the session's shared folder.

    The query runs as deep as the tree, so the limit on its rows, meant for endless recursion, is lifted meanwhile.
    """
    spark, limit = starts.sparkSession, "spark.sql.cteRecursionRowLimit"
    before, path = spark.conf.get(limit), scratch_path(starts.sparkSession, "merkle-climb")
    spark.conf.set(limit, "-1")
    try:
        spark.sql(CLIMB, starts=starts, runs=materialize(runs.coalesce(shuffle_partitions(spark)))).write.parquet(path)
    finally:
        spark.conf.set(limit, before)
    return spark.read.parquet(path)


def manifest(docs: DataFrame, changed: Column) -> DataFrame:
    """Hashes, proof and verdict of every document: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    `folded_root` is what the proof gives for the document as it is now, after the texts that `changed` picks were
    lower-cased; `verified` tells whether it still equals the root. Fields that are NULL hash as '-'. Documents are in
    order of doc_id, NULL first, repeated ones by hash; all count. An empty table has no tree and gives no rows.
    """
    hashed = materialize(leaves(docs, changed))
    placed = number_rows(hashed, ["doc_id", "leaf", "present"], ["tree"], name="pos")
    sizes, n_trees = checkpoint_counted(hashed.groupBy("tree").agg(F.count(F.lit(1)).alias("size")))
    small = F.broadcast if n_trees <= BROADCAST_TREES else lambda df: df

    # The documents' own runs. A language with a single document has its leaf for a hash.
    docs_of_run = F.sort_array(F.collect_list(F.struct("pos", "doc_id", "leaf", "present")))
    groups = placed.groupBy("tree", F.expr(f"pos div {FANOUT}").alias("run")).agg(docs_of_run.alias("docs"))
    groups = materialize(groups.join(small(sizes), "tree").withColumn("members", F.array_join("docs.leaf", "")))
    own = F.when(F.col("size") > 1, F.sha2("members", 256)).otherwise(F.col("members"))
    levels, lasts = build_runs(groups.select("tree", F.col("run").alias("pos"), own.alias("hash"), F.ceil(F.col("size") / FANOUT).alias("size")), 1)
    ranked = materialize(number_rows(lasts, ["tree"], name="pos"))
    top_levels, top = build_runs(ranked.select(F.lit(TOP).alias("tree"), "pos", F.col("last").alias("hash"), F.lit(n_trees).cast("long").alias("size")), 0)
    root = top.first()
    root = root and root["last"]

    # Where a language's last run links to: its place in the top tree, or nowhere if it is the only language.
    entry = F.when(F.lit(n_trees > 1), place(F.lit(TOP), F.lit(0), F.col("pos")))
    languages = small(ranked.select("tree", F.col("last").alias("subroot"), entry.alias("entry")))
    runs = reduce(DataFrame.union, [*(link(level, languages) for level in levels), *(link(level) for level in top_levels), no_runs(docs)])

    # Each document is folded with the siblings in its own run before the climb.
    slot = lambda d: (d["pos"] % FANOUT).cast("int")
    before = lambda d: F.left(F.col("members"), HASH_CHARS * slot(d))
    after = lambda d: F.substring(F.col("members"), HASH_CHARS * (slot(d) + 1) + 1, F.lit(HASH_CHARS * FANOUT))
    folded = lambda d: F.when(F.col("size") > 1, F.sha2(F.concat(before(d), d["present"], after(d)), 256)).otherwise(d["present"])
    above = F.when(F.col("size") > FANOUT, place(F.col("tree"), F.lit(1), F.col("run"))).otherwise(F.col("entry"))
    groups = groups.withColumn("start", F.monotonically_increasing_id()).join(languages, "tree").select(
        "start", "subroot", F.transform("docs", folded).alias("folded"), above.alias("at"),
        F.transform("docs", lambda d: F.struct(d["doc_id"].alias("doc_id"), d["leaf"].alias("leaf"), F.concat(before(d), after(d)).alias("beside"))).alias("docs"),
    )

    climbed = stored_climb(groups.select("start", "folded", "at.*"), runs)
    rows = groups.select("start", "subroot", "docs").join(climbed, "start")
    rows = rows.select("subroot", "above", F.inline(F.arrays_zip("docs", "folded")))
    return rows.select(
        "docs.doc_id", "docs.leaf", "subroot", F.lit(root).alias("root"), F.sha2(F.concat("docs.beside", "above"), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.lit(root)).alias("verified"),
    )
