"""Versioned object snapshots: heads, listings, sizes, diffs, merges, history and staged changes.

A snapshot is the object listing of one commit. Everything here is a set operation on listing tables:
diffs and merges are full outer joins on path, history is a reachability walk over parent links,
and applying staged changes resolves "last change wins" with window-free aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brickyard.operators.closure import reachable_by_doubling
from brickyard.operators.numbering import number_rows
from brickyard.session import broadcast_if_small, checkpoint_counted, materialize, store_table

SNAPSHOT_COLUMNS = ["commit_id", "path", "size", "checksum", "mtime", "physical_address", "content_type"]


def snapshots(entries: DataFrame) -> DataFrame:
    """Distinct listing rows per commit; a listing page read twice gives repeated rows."""
    return entries.dropDuplicates(["commit_id", "path"])


def heads(refs: DataFrame, branch: str | None = None) -> DataFrame:
    r = refs.select("repo", "branch", "commit_id").distinct()
    return r.where(F.col("branch") == branch) if branch is not None else r


def head_snapshots(refs: DataFrame, entries: DataFrame, branch: str | None = None) -> DataFrame:
    """Listing of each branch head: repo, branch plus snapshot columns."""
    return heads(refs, branch).join(snapshots(entries), "commit_id")


def versioned_address(repo: Column, ref: Column, path: Column) -> Column:
    return F.concat(F.lit("lakefs://"), repo, F.lit("/"), ref, F.lit("/"), path)


def snapshot_at(refs: DataFrame, entries: DataFrame) -> DataFrame:
    return head_snapshots(refs, entries).select(
        "repo", "branch", "path", "size", "checksum", versioned_address(F.col("repo"), F.col("branch"), F.col("path")).alias("address")
    )


def list_objects(listing: DataFrame, prefix: str = "", delimiter: str | None = "/", after: str = "", amount: int | None = None, by: str = "repo") -> DataFrame:
    """Prefix listing: objects directly under `prefix` plus rolled-up common prefixes, in byte order, with paging."""
    under = listing.where(F.col("path").startswith(prefix)) if prefix else listing
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    if delimiter:
        rolled = F.instr(rest, delimiter) > 0
        name = F.when(rolled, F.concat(F.lit(prefix), F.substring_index(rest, delimiter, 1), F.lit(delimiter))).otherwise(F.col("path"))
    else:
        rolled = F.lit(False)
        name = F.col("path")
    rows = under.select(
        by,
        name.alias("name"),
        F.when(rolled, F.lit("common_prefix")).otherwise(F.lit("object")).alias("kind"),
        F.when(~rolled, F.col("size")).alias("size"),
        F.when(~rolled, F.col("checksum")).alias("checksum"),
    ).distinct()
    if after:
        rows = rows.where(F.col("name") > F.lit(after))
    if amount is not None:
        rows = top_n_per_group(rows, [by], "name", amount)
    return rows


def top_n_per_group(df: DataFrame, group_cols: list[str], order_col: str, n: int, salt_buckets: int = 64) -> DataFrame:
    """The first `n` rows per group by `order_col`, in two rounds so a huge group never sits in one task.

    Round one keeps the first n rows of each (group, salt) slice, the salt being a hash of the order
    key; round two ranks the at most n * salt_buckets survivors of each group.
    """
    salted = df.withColumn("_salt", F.abs(F.xxhash64(F.col(order_col))) % salt_buckets)
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(order_col)
    firsts = salted.withColumn("_n", F.row_number().over(w1)).where(F.col("_n") <= n).drop("_n", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(order_col)
    return firsts.withColumn("_n", F.row_number().over(w2)).where(F.col("_n") <= n).drop("_n")


def storage_size(listing: DataFrame, by: str = "repo") -> DataFrame:
    """Objects and bytes overall (prefix NULL) and per top-level prefix ('' for paths without '/')."""
    top = F.when(F.instr("path", "/") > 0, F.concat(F.substring_index("path", "/", 1), F.lit("/"))).otherwise(F.lit(""))
    return (
        listing.select(by, top.alias("prefix"), "size")
        .rollup(by, "prefix")
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("size").cast("bigint").alias("bytes"))
        .where(F.col(by).isNotNull())
    )


def diff(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Paths added, removed or changed (by checksum, NULL equal to NULL) between two listings."""
    l = left.select(*keys, "path", F.col("checksum").alias("left_checksum"), F.lit(True).alias("_l"))
    r = right.select(*keys, "path", F.col("checksum").alias("right_checksum"), F.lit(True).alias("_r"))
    j = l.join(r, keys + ["path"], "full_outer")
    change = (
        F.when(F.col("_l").isNull(), F.lit("added"))
        .when(F.col("_r").isNull(), F.lit("removed"))
        .when(~F.col("left_checksum").eqNullSafe(F.col("right_checksum")), F.lit("changed"))
    )
    return j.select(*keys, "path", change.alias("change"), "left_checksum", "right_checksum").where(F.col("change").isNotNull())


def commit_edges(commits: DataFrame) -> DataFrame:
    """Parent links (src child → dst parent) whose parent is a known commit."""
    known = commits.select(F.col("commit_id").alias("dst"))
    links = commits.select(F.col("commit_id").alias("src"), F.explode("parents").alias("dst"))
    return links.join(known, "dst", "left_semi")


def ancestors(commits: DataFrame, starts: DataFrame) -> DataFrame:
    """`key, commit_id` for each start commit (`key, node`) that is known, and every commit reachable from it."""
    found = reachable_by_doubling(commit_edges(commits), starts)
    selfs = starts.select("key", "node").join(commits.select(F.col("commit_id").alias("node")), "node", "left_semi").select("key", "node")
    return selfs.union(found).distinct().withColumnRenamed("node", "commit_id")


def commit_history(refs: DataFrame, commits: DataFrame, after: int | None = None, amount: int | None = None) -> DataFrame:
    """Head and ancestors of every branch, newest first, each once; `pos` from 0."""
    h = heads(refs)
    starts = h.select(F.struct("repo", "branch").alias("key"), F.col("commit_id").alias("node"))
    anc = ancestors(commits, starts)
    info = commits.select("commit_id", "created_at", "message")
    rows = anc.join(info, "commit_id").select(
        F.col("key.repo").alias("repo"), F.col("key.branch").alias("branch"), "commit_id", "created_at", "message"
    )
    # Newest first: number by the negated time, ties by commit id, within each branch.
    rows = number_rows(rows.withColumn("_t", -F.unix_micros("created_at")), ["_t", "commit_id"], ["repo", "branch"], name="pos").drop("_t")
    if after is not None:
        rows = rows.where(F.col("pos") > after)
    if amount is not None:
        start = (after + 1) if after is not None else 0
        rows = rows.where(F.col("pos") < start + amount)
    return rows.select("repo", "branch", "pos", "commit_id", "created_at", "message")


def merge_base(refs: DataFrame, commits: DataFrame, left: str = "main", right: str = "dev") -> DataFrame:
    """Best common ancestor of two branch heads per repo: latest created_at, ties by smallest commit_id."""
    h = heads(refs).where(F.col("branch").isin(left, right))
    starts = h.select(F.struct("repo", "branch").alias("key"), F.col("commit_id").alias("node"))
    anc = ancestors(commits, starts).select(F.col("key.repo").alias("repo"), F.col("key.branch").alias("branch"), "commit_id")
    common = (
        anc.groupBy("repo", "commit_id")
        .agg(F.countDistinct("branch").alias("n"))
        .where(F.col("n") == 2)
        .select("repo", "commit_id")
    )
    # A common ancestor's ancestors are common too, so the proper ancestors of common commits are
    # exactly the parents of common commits (and their ancestors, which are parents of others).
    edges = commit_edges(commits)
    dominated = common.join(edges, common["commit_id"] == edges["src"]).select("repo", F.col("dst").alias("commit_id"))
    candidates = common.join(dominated, ["repo", "commit_id"], "left_anti")
    info = commits.select("commit_id", "created_at")
    best = candidates.join(info, "commit_id").groupBy("repo").agg(
        F.min_by(F.col("commit_id"), F.struct((-F.unix_micros("created_at")).alias("t"), F.col("commit_id").alias("c"))).alias("commit_id"),
    )
    return best.select("repo", "commit_id")


def three_way_merge(base: DataFrame, source: DataFrame, dest: DataFrame, strategy: str | None = None) -> DataFrame:
    """Per path: take the side that changed from base; both changed differently is a conflict.

    Inputs have `repo, path, size, checksum`. `strategy` 'source-wins' or 'dest-wins' resolves conflicts.
    `present` tells whether the side taken holds the path; an object without a checksum is present too.
    """
    b = base.select("repo", "path", F.col("checksum").alias("b_ck"), F.lit(True).alias("b_has"))
    s = source.select("repo", "path", F.col("checksum").alias("s_ck"), F.col("size").alias("s_size"), F.lit(True).alias("s_has"))
    d = dest.select("repo", "path", F.col("checksum").alias("d_ck"), F.col("size").alias("d_size"), F.lit(True).alias("d_has"))
    j = s.join(d, ["repo", "path"], "full_outer").join(b, ["repo", "path"], "full_outer")
    j = j.withColumns({c: F.coalesce(F.col(c), F.lit(False)) for c in ["b_has", "s_has", "d_has"]})

    def same(has1, ck1, has2, ck2):
        return (~F.col(has1) & ~F.col(has2)) | (F.col(has1) & F.col(has2) & F.col(ck1).eqNullSafe(F.col(ck2)))

    outcome = (
        F.when(same("s_has", "s_ck", "d_has", "d_ck"), F.lit("same"))
        .when(same("s_has", "s_ck", "b_has", "b_ck"), F.lit("dest"))
        .when(same("d_has", "d_ck", "b_has", "b_ck"), F.lit("source"))
        .otherwise(F.lit("conflict"))
    )
    j = j.withColumn("outcome", outcome)
    if strategy == "source-wins":
        j = j.withColumn("outcome", F.when(F.col("outcome") == "conflict", F.lit("source")).otherwise(F.col("outcome")))
    elif strategy == "dest-wins":
        j = j.withColumn("outcome", F.when(F.col("outcome") == "conflict", F.lit("dest")).otherwise(F.col("outcome")))
    elif strategy is not None:
        raise ValueError(f"unknown merge strategy: {strategy}")
    take_source = F.col("outcome") == "source"
    take_dest = F.col("outcome").isin("dest", "same")
    return j.select(
        "repo",
        "path",
        "outcome",
        F.when(take_source, F.col("s_ck")).when(take_dest, F.col("d_ck")).alias("checksum"),
        F.when(take_source, F.col("s_size")).when(take_dest, F.col("d_size")).cast("bigint").alias("size"),
        (take_source & F.col("s_has") | take_dest & F.col("d_has")).alias("present"),
    )


def merge_branches(refs: DataFrame, commits: DataFrame, entries: DataFrame, source: str = "dev", dest: str = "main") -> tuple[DataFrame, DataFrame]:
    """Merge one branch into another in every repository where both have a common ancestor.

    Returns (merges, snapshot). `merges` has repo, status, old_head, source_head and commit_id. 'unchanged': the source
    holds nothing new; 'refused': both sides changed a path differently; else 'merged', and commit_id is a new one, made
    of the repository and both heads. `snapshot` has the full entries of the new commits, each from the side taken.
    """
    listed = snapshots(entries)
    side = lambda branch, name: heads(refs, branch).select("repo", F.col("commit_id").alias(name))
    sides = merge_base(refs, commits, dest, source).withColumnRenamed("commit_id", "base")
    sides = materialize(sides.join(side(dest, "old_head"), "repo").join(side(source, "source_head"), "repo"))
    ahead = sides.where("base != source_head")
    listing = lambda head: ahead.select("repo", F.col(head).alias("commit_id")).join(listed, "commit_id")
    merged = materialize(three_way_merge(listing("base"), listing("source_head"), listing("old_head")))
    conflicts = merged.where("outcome = 'conflict'").groupBy("repo").agg(F.count(F.lit(1)).alias("conflicts"))
    status = F.when(F.col("base") == F.col("source_head"), "unchanged").when(F.col("conflicts").isNotNull(), "refused").otherwise("merged")
    new_id = F.sha2(F.concat_ws("|", F.lit("merge"), "repo", "old_head", "source_head"), 256)
    merges = materialize(sides.join(conflicts, "repo", "left").withColumn("status", status).select(
        "repo", "status", "old_head", "source_head", F.when(F.col("status") == "merged", new_id).otherwise(F.col("old_head")).alias("commit_id")
    ))
    taken = merged.where("present").join(merges.where("status = 'merged'"), "repo").select(
        "path", F.col("commit_id").alias("new_id"), F.when(F.col("outcome") == "source", F.col("source_head")).otherwise(F.col("old_head")).alias("commit_id")
    )
    snapshot = taken.join(listed, ["commit_id", "path"]).withColumn("commit_id", F.col("new_id")).select(*SNAPSHOT_COLUMNS)
    return merges, snapshot


def browse(changes: DataFrame, by: str = "repo") -> DataFrame:
    """Differing paths folder by folder: objects right in each folder, and subfolders with the number of paths below.

    Every folder from the root ('') down gets its own listing, numbered from 0 in byte order of the names. A path counts
    once per level, in parts that are added up before they meet, so the root of a huge tree is no hot spot.
    """
    steps = F.split("path", "/", -1)
    folder = lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, F.lit(1), i), "/"), F.lit("/")))
    last = F.size(steps) - 1
    levels = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        folder(i).alias("folder"),
        F.when((i < last), F.concat(F.array_join(F.slice(steps, F.lit(1), i + 1), "/"), F.lit("/"))).otherwise(F.col("path")).alias("name"),
        F.when(i < last, F.lit("common_prefix")).otherwise(F.lit("object")).alias("kind"),
        F.when(i == last, F.col("change")).alias("change"),
    ))
    rows = changes.select(by, F.inline(levels)).groupBy(by, "folder", "name", "kind", "change").agg(F.count(F.lit(1)).alias("paths"))
    return number_rows(rows, ["name", "kind"], [by, "folder"], name="pos").select(by, "folder", "pos", "name", "kind", "change", "paths")


def compare_stores(source: DataFrame, dest: DataFrame) -> DataFrame:
    """Per path: match, differ, source_only or dest_only by size and checksum (NULL equals NULL)."""
    s = source.select("path", F.col("size").alias("source_size"), F.col("checksum").alias("s_ck"), F.lit(True).alias("s_has"))
    d = dest.select("path", F.col("size").alias("dest_size"), F.col("checksum").alias("d_ck"), F.lit(True).alias("d_has"))
    j = s.join(d, "path", "full_outer")
    result = (
        F.when(F.col("d_has").isNull(), F.lit("source_only"))
        .when(F.col("s_has").isNull(), F.lit("dest_only"))
        .when(F.col("source_size").eqNullSafe(F.col("dest_size")) & F.col("s_ck").eqNullSafe(F.col("d_ck")), F.lit("match"))
        .otherwise(F.lit("differ"))
    )
    return j.select("path", result.alias("result"), "source_size", "dest_size")


def glob_to_regex(pattern: str) -> str:
    """A path glob as a Java regex: '**' any characters, '*' any characters but '/', '?' one character."""
    out = ["(?s)^"]
    i = 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            if i + 1 < len(pattern) and pattern[i + 1] == "*":
                out.append(".*")
                i += 2
                continue
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c in ".^$+{}()|[]\\":
            out.append("\\" + c)
        else:
            out.append(c)
        i += 1
    out.append("\\z")
    return "".join(out)


def plan_transfer(
    source: DataFrame,
    dest: DataFrame,
    mode: str = "sync",
    filters: list[tuple[str, str]] | None = None,
    checksum: bool = True,
    times: bool = False,
    ignore_times: bool = False,
    delete_excluded: bool = False,
) -> DataFrame:
    """copy, skip, delete or exclude per path; the plan is the dry run.

    Files on both sides are equal when their sizes are, and with `checksum` their checksums, with `times` their
    modified_time; NULL equals NULL only. `ignore_times` copies them all. `delete_excluded` deletes what the
    destination has of excluded paths.

    `filters` are ('include' | 'exclude', glob) rules; the first matching rule decides and paths that
    match none are included. `mode` 'sync' deletes destination extras, 'copy' never deletes, 'move'
    copies and then deletes each copied or skipped source ('move' and 'delete_source' actions).
    """
    if mode not in ("sync", "copy", "move"):
        raise ValueError(f"unknown transfer mode: {mode}")
    time = lambda side: [F.col("modified_time").alias(f"{side}_time")] if times else []
    s = source.select("path", F.col("size").alias("s_size"), F.col("checksum").alias("s_ck"), F.lit(True).alias("s_has"), *time("s"))
    d = dest.select("path", F.col("size").alias("d_size"), F.col("checksum").alias("d_ck"), F.lit(True).alias("d_has"), *time("d"))
    j = s.join(d, "path", "full_outer")
    included = F.lit(True)
    if filters:
        rule = None
        for kind, glob in filters:
            keep = F.lit(kind == "include")
            cond = F.col("path").rlike(glob_to_regex(glob))
            rule = F.when(cond, keep) if rule is None else rule.when(cond, keep)
        included = rule.otherwise(F.lit(True))
    equal = F.col("s_size").eqNullSafe(F.col("d_size")) & F.lit(not ignore_times)
    if times:
        equal = equal & F.col("s_time").eqNullSafe(F.col("d_time"))
    if checksum:
        equal = equal & F.col("s_ck").eqNullSafe(F.col("d_ck"))
    only_dest = F.col("s_has").isNull()
    only_source = F.col("d_has").isNull()
    copy_action = "move" if mode == "move" else "copy"
    skip_action = "delete_source" if mode == "move" else "skip"
    dest_extra = "delete" if mode == "sync" else "skip"
    action = (
        F.when(~included & F.lit(delete_excluded) & F.col("d_has").isNotNull(), F.lit("delete"))
        .when(~included, F.lit("exclude"))
        .when(only_dest, F.lit(dest_extra))
        .when(only_source, F.lit(copy_action))
        .when(equal, F.lit(skip_action))
        .otherwise(F.lit(copy_action))
    )
    return j.select(
        "path",
        action.alias("action"),
        F.when(F.col("s_has").isNotNull(), F.col("s_size")).otherwise(F.col("d_size")).alias("size"),
        F.when(F.col("s_has").isNotNull(), F.col("s_ck")).otherwise(F.col("d_ck")).alias("checksum"),
    )


def _order(seq: Column, change_id: Column, sub: int) -> Column:
    return F.struct(seq.alias("seq"), change_id.alias("change_id"), F.lit(sub).alias("sub"))


def _pieces(rows: DataFrame, text: str, lengths: DataFrame, start: str, rest: str) -> DataFrame:
    """Each row once per length that fits, with its text cut there: few distinct lengths make prefixes an equi-join."""
    cut = rows.join(F.broadcast(lengths.toDF("_n").where("_n is not null").distinct()), F.length(text) >= F.col("_n"))
    return cut.withColumn(start, F.expr(f"substring({text}, 1, _n)")).withColumn(rest, F.expr(f"substring({text}, _n + 1)")).drop("_n")


def _imported(imports: DataFrame, objects: DataFrame) -> DataFrame:
    """Every object that an import adds, with the path it gets. The objects stay where they are if the imports are few."""
    found = _pieces(objects, "object_uri", imports.select(F.length("prefix")), "prefix", "rest")
    return found.join(broadcast_if_small(imports, imports.count()), "prefix").withColumn("path", F.concat("to", "rest"))


def _imported_at(paths: DataFrame, imports: DataFrame, objects: DataFrame) -> DataFrame:
    """What imports add at the given paths (repo, branch, path), looked up path by path."""
    found = _pieces(paths, "path", imports.select(F.length("to")), "to", "rest").join(imports, ["repo", "branch", "to"])
    return found.withColumn("object_uri", F.concat("prefix", "rest")).join(objects, "object_uri")


def _overlapping(imports: DataFrame) -> DataFrame:
    """`repo, branch, to` of imports that may add the same path as another one of their branch: equal or nested targets."""
    key = ["repo", "branch"]
    targets = materialize(imports.groupBy(*key, "to").agg(F.count(F.lit(1)).alias("n")))
    inner = _pieces(targets.select(*key, F.col("to").alias("inner")), "inner", targets.select(F.length("to")), "to", "rest").where("rest != ''")
    nested = inner.join(targets, [*key, "to"])
    return targets.where("n > 1").select(*key, "to").union(nested.select(*key, "to")).union(nested.select(*key, "inner")).distinct()


def apply_changes(head: DataFrame, changes: DataFrame, cache_objects: DataFrame) -> DataFrame:
    """Next snapshot per branch after its staged changes, the last change to a path winning: both parts of `next_snapshots`."""
    named, fresh = next_snapshots(head, changes, cache_objects)
    return named.unionByName(fresh)


def next_snapshots(head: DataFrame, changes: DataFrame, cache_objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next snapshot per branch after its staged changes, in two parts that share no path.

    `head(repo, branch, path, size, checksum, mtime)`; `changes` as staged (deduplicated by change_id);
    `cache_objects(object_uri, size, checksum)`. Copies and moves read the source's entry as it is
    after all earlier changes; they are resolved in rounds, each settling the copies whose source's
    latest earlier change is already settled, so chains of copies need one round per link.

    Imports can add far more objects than there are in the store, since many branches import the same ones. So the
    first part has all paths that the head or another change names, with what imports add there; the second has the
    rest of the imported objects, which no round needs. They are all new to their branch and are only listed when read.
    """
    key = ["repo", "branch"]
    head = store_table(head.select(*key, "path", "size", "checksum", "mtime"), "heads")
    ch = materialize(changes.select(*key, "change_id", "seq", "op", "path", "source_path", "size", "checksum", "staged_at"))
    write_cols = [*key, "path", "o", "kind", "size", "checksum", "mtime", "src"]

    def writes(df, path, o, kind, size, checksum, src):
        return df.select(
            *key, path.alias("path"), o.alias("o"), F.lit(kind).alias("kind"), size.cast("bigint").alias("size"),
            checksum.cast("string").alias("checksum"), F.col("staged_at").alias("mtime"), src.cast("string").alias("src"),
        )

    none = F.lit(None)
    first, second = (_order(F.col("seq"), F.col("change_id"), n) for n in (0, 1))
    puts = writes(ch.where(F.col("op") == "put"), F.col("path"), first, "val", F.col("size"), F.col("checksum"), none)
    deletes = writes(ch.where(F.col("op") == "delete"), F.col("path"), first, "absent", none, none, none)
    copies = writes(ch.where(F.col("op").isin("copy", "move")), F.col("path"), first, "ref", none, none, F.col("source_path"))
    move_away = writes(ch.where(F.col("op") == "move"), F.col("source_path"), second, "absent", none, none, none)
    own = puts.unionByName(deletes).unionByName(copies).unionByName(move_away)

    imports = materialize(ch.where((F.col("op") == "import") & F.col("source_path").isNotNull()).select(
        *key, "change_id", "seq", F.col("path").alias("to"), F.col("source_path").alias("prefix"), "staged_at"
    ))
    objects = cache_objects.select("object_uri", F.col("size").alias("o_size"), F.col("checksum").alias("o_ck"))
    objects = store_table(objects.dropDuplicates(["object_uri"]), "objects")
    add = lambda rows: writes(rows, F.col("path"), first, "val", F.col("o_size"), F.col("o_ck"), none)
    named = own.select(*key, "path").union(copies.select(*key, "src")).union(head.select(*key, "path")).distinct()
    met = materialize(_imported_at(named, imports, objects))
    nowhere = _imported(imports.where("to is null"), objects)
    w, unresolved = checkpoint_counted(own.unionByName(add(met)).unionByName(add(nowhere)), F.col("kind") == "ref")
    head_vals = head.select(*key, F.col("path").alias("src"), F.col("size").alias("h_size"), F.col("checksum").alias("h_ck"), F.lit(True).alias("h_has"))
    while unresolved > 0:
        refs = w.where(F.col("kind") == "ref")
        settled = w.where(F.col("kind") != "ref")
        cand = w.select(*key, F.col("path").alias("src"), F.col("o").alias("po"), F.col("kind").alias("pk"),
                        F.col("size").alias("ps"), F.col("checksum").alias("pc"))
        r = refs.withColumn("rid", F.struct(*key, "path", "o"))
        prev = (
            r.join(cand, [*key, "src"], "left")
            .where(F.col("po").isNull() | (F.col("po") < F.col("o")))
            .groupBy("rid")
            .agg(F.max_by(F.struct("pk", "ps", "pc"), F.col("po")).alias("p"))
        )
        r = r.join(prev, "rid", "left").join(head_vals, [*key, "src"], "left")
        pk = F.col("p.pk")
        resolved = (
            r.withColumn(
                "kind",
                F.when(pk.isNull(), F.when(F.col("h_has"), F.lit("val")).otherwise(F.lit("noop")))
                .when(pk == "val", F.lit("val"))
                .when(pk == "absent", F.lit("noop"))
                .otherwise(F.lit("ref")),
            )
            .withColumn("size", F.when(pk.isNull(), F.col("h_size")).when(pk == "val", F.col("p.ps")))
            .withColumn("checksum", F.when(pk.isNull(), F.col("h_ck")).when(pk == "val", F.col("p.pc")))
            .select(*write_cols)
            .where(F.col("kind") != "noop")
        )
        w, unresolved = checkpoint_counted(settled.unionByName(resolved), F.col("kind") == "ref")
    final = w.groupBy(*key, "path").agg(F.max_by(F.struct("kind", "size", "checksum", "mtime"), F.col("o")).alias("f"))
    touched = final.select(*key, "path")
    kept = head.join(touched, [*key, "path"], "left_anti").select(*key, "path", "size", "checksum", "mtime")
    written = final.where(F.col("f.kind") == "val").select(*key, "path", F.col("f.size").alias("size"), F.col("f.checksum").alias("checksum"), F.col("f.mtime").alias("mtime"))

    crowded = materialize(_overlapping(imports))
    seen = broadcast_if_small(met.select("change_id", "object_uri"), met.count())
    rest = lambda how: add(_imported(imports.join(crowded, [*key, "to"], how), objects).join(seen, ["change_id", "object_uri"], "left_anti"))
    last = rest("left_semi").groupBy(*key, "path").agg(F.max_by(F.struct("size", "checksum", "mtime"), F.col("o")).alias("f"))
    alone = rest("left_anti").where("path is not null").select(*key, "path", "size", "checksum", "mtime")
    return store_table(kept.unionByName(written), "named-paths"), alone.unionByName(last.select(*key, "path", "f.*"))
