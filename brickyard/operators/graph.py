"""Graph build and query over statement tables.

* Encoding assigns dense ids per dictionary section in byte order of the term text, through
  range partitioning (see `numbering`), so ids depend only on the set of statements.
* Patterns are filters and projections on the triple table; conjunctions are equi-joins on the
  shared, always-bound variables, optional parts are left joins, negation is an anti join.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions import terms as T
from brickyard.operators.components import components
from brickyard.operators.numbering import number_rows
from brickyard.session import broadcast_if_small, checkpoint_counted, materialize, shuffle_partitions

SHARED, SUBJECT, OBJECT, PREDICATE = "shared", "subject", "object", "predicate"
# Predicate dictionaries up to this many rows are broadcast to the triples.
PREDICATE_BROADCAST_ROWS = 1_000_000


class EmptyGraphError(ValueError):
    """Raised when a graph without any statement is encoded or summarised."""


def triples(stmts: DataFrame) -> DataFrame:
    """The set of distinct (s, p, o), graph labels ignored."""
    return stmts.select("s", "p", "o").distinct()


def distinct_rows(rows: DataFrame) -> DataFrame:
    """The distinct rows, found in as many tasks as the session has shuffle partitions.

    For large sets of statements: no task collects the terms of a whole input split or of a coalesced partition.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *rows.columns).distinct()


def look_up(rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join rows with a table that has each key once.

    A task keeps only its part of the table in memory and streams the rows, so a term that millions of statements
    share needs no sort of them.
    """
    return rows.join(table.hint("shuffle_hash"), on, how)


def merge_graphs(*graphs: DataFrame) -> DataFrame:
    """Set union of triple sets, independent of how the input was split."""
    out = graphs[0].select("s", "p", "o")
    for g in graphs[1:]:
        out = out.unionByName(g.select("s", "p", "o"))
    return out.distinct()


def quads(stmts: DataFrame) -> DataFrame:
    """Distinct (s, p, o, g) in named graphs."""
    return stmts.where(F.col("g").isNotNull()).select("s", "p", "o", "g").distinct()


def match(graph: DataFrame, s: str | None = None, p: str | None = None, o: str | None = None, g: str | None = None) -> DataFrame:
    """Bindings of one pattern. Each position is a term (normal text), a '?var', or None (ignored).

    A variable used twice must bind equal terms. Result columns are the variable names.
    """
    df = graph
    out: dict[str, Column] = {}
    for col, spec in (("s", s), ("p", p), ("o", o), ("g", g)):
        if spec is None:
            continue
        if spec.startswith("?"):
            var = spec[1:]
            if var in out:
                df = df.where(F.col(col) == out[var])
            else:
                out[var] = F.col(col)
        else:
            df = df.where(F.col(col) == F.lit(spec))
    return df.select(*[c.alias(v) for v, c in out.items()]).distinct() if out else df.limit(1).select()


def join_all(*bindings: DataFrame) -> DataFrame:
    """Conjunction: natural inner join on shared variables, in the order given (most selective first)."""
    result = bindings[0]
    for b in bindings[1:]:
        shared = [c for c in result.columns if c in b.columns]
        result = result.join(b, shared, "inner") if shared else result.crossJoin(b)
    return result


def optional(left: DataFrame, right: DataFrame) -> DataFrame:
    shared = [c for c in left.columns if c in right.columns]
    return left.join(right, shared, "left")


def _matches(left: DataFrame, right: DataFrame, may_be_unbound: list[str], condition: Column | None) -> DataFrame:
    """Rows of `left` (with `_row`) joined with every row of `right` that agrees on all variables bound in both.

    Rows are split by which of the named variables they bind. Two parts meet in an equi-join on what both bind; a
    variable that only one side binds keeps its value.
    """
    shared = [c for c in left.columns if c in right.columns]
    loose = [c for c in shared if c in may_be_unbound]
    parts = []
    for has_left in itertools.product((True, False), repeat=len(loose)):
        for has_right in itertools.product((True, False), repeat=len(loose)):
            a = left.where(reduce(Column.__and__, (F.col(c).isNotNull() == h for c, h in zip(loose, has_left)), F.lit(True)))
            b = right.where(reduce(Column.__and__, (F.col(c).isNotNull() == h for c, h in zip(loose, has_right)), F.lit(True)))
            from_right = [c for c, x, y in zip(loose, has_left, has_right) if y and not x]
            neither = [c for c, x, y in zip(loose, has_left, has_right) if not (x or y)]
            only_left = [c for c, x, y in zip(loose, has_left, has_right) if x and not y]
            keys = [c for c in shared if c not in from_right + neither + only_left]
            if not keys:
                raise ValueError("patterns that share no bound variable would build all pairs")
            parts.append(a.drop(*from_right).join(b.drop(*only_left, *neither), keys))
    found = reduce(lambda x, y: x.unionByName(y), parts)
    return found if condition is None else found.where(condition)


def optional_unbound(left: DataFrame, right: DataFrame, may_be_unbound: list[str], condition: Column | None = None) -> DataFrame:
    """Extend rows by all agreeing rows of `right`; keep those without any as they are.

    Unlike `optional`, variables in `may_be_unbound` can be NULL on either side: an unbound one takes the other side's
    value, a bound one is never changed. `condition` decides on a joined row whether it counts.
    """
    rows = materialize(left).withColumn("_row", F.monotonically_increasing_id())
    found = materialize(_matches(rows, right, may_be_unbound, condition))
    alone = rows.join(found.select("_row").distinct(), "_row", "left_anti")
    return found.unionByName(alone, allowMissingColumns=True).drop("_row")


def exists(left: DataFrame, right: DataFrame, may_be_unbound: list[str] = (), condition: Column | None = None, negate: bool = False) -> DataFrame:
    """The rows that some row of `right` agrees with, or with `negate` those that none does."""
    rows = materialize(left).withColumn("_row", F.monotonically_increasing_id())
    found = _matches(rows, right, list(may_be_unbound), condition).select("_row").distinct()
    return rows.join(found, "_row", "left_anti" if negate else "left_semi").drop("_row")


def union(*bindings: DataFrame) -> DataFrame:
    result = bindings[0]
    for b in bindings[1:]:
        result = result.unionByName(b, allowMissingColumns=True)
    return result


def minus(left: DataFrame, right: DataFrame) -> DataFrame:
    shared = [c for c in left.columns if c in right.columns]
    return left.join(right.select(*shared).distinct(), shared, "left_anti") if shared else left


def term_order_kind(t: Column) -> Column:
    """Sort rank of a term kind: unbound, blank node, IRI, literal."""
    return F.when(t.isNull(), 0).when(T.is_blank(t), 1).when(T.is_iri(t), 2).otherwise(3)


def term_order(t: Column) -> list[Column]:
    """Sort keys of a term: its kind, the value of a numeric literal (after all other literals), its text."""
    return [term_order_kind(t), numeric_value(t), t]


def header_counts(graph: DataFrame) -> DataFrame:
    """triples, subjects, predicates, objects and shared terms of a triple set; fails on an empty graph."""
    counts = graph.agg(
        F.count(F.lit(1)).alias("triples"),
        F.count_distinct("s").alias("subjects"),
        F.count_distinct("p").alias("predicates"),
        F.count_distinct("o").alias("objects"),
    )
    shared = graph.select(F.col("s").alias("t")).distinct().join(graph.select(F.col("o").alias("t")).distinct(), "t").agg(
        F.count(F.lit(1)).alias("shared")
    )
    return counts.crossJoin(shared).select(
        F.when(F.col("triples") == 0, F.raise_error(F.lit("the graph has no statement"))).otherwise(F.col("triples")).cast("bigint").alias("triples"),
        F.col("subjects").cast("bigint"),
        F.col("predicates").cast("bigint"),
        F.col("objects").cast("bigint"),
        F.col("shared").cast("bigint"),
    )


def term_roles(subject_terms: DataFrame, object_terms: DataFrame, predicate_terms: DataFrame) -> DataFrame:
    """`role, term` for every term: shared, subject-only, object-only; predicates separately."""
    used = subject_terms.select("term", F.lit(True).alias("as_s"), F.lit(False).alias("as_o"))
    used = used.union(object_terms.select("term", F.lit(False), F.lit(True))).groupBy("term").agg(F.max("as_s").alias("as_s"), F.max("as_o").alias("as_o"))
    role = F.when(F.col("as_s") & F.col("as_o"), SHARED).when(F.col("as_s"), SUBJECT).otherwise(OBJECT)
    so = used.select(role.alias("role"), "term")
    return so.unionByName(predicate_terms.select(F.lit(PREDICATE).alias("role"), "term").distinct())


def build_dictionary(roles: DataFrame) -> DataFrame:
    """Dense ids per section in byte order: shared 1..k, subject-only and object-only from k+1, predicates from 1."""
    tasks = shuffle_partitions(roles.sparkSession)
    numbered, totals = number_rows(roles, ["term"], ["role"], tasks, name="idx", with_totals=True)
    k = totals.get((SHARED,), 0)
    base = F.when(F.col("role").isin(SUBJECT, OBJECT), F.lit(k + 1)).otherwise(F.lit(1))
    return numbered.select("role", (F.col("idx") + base).cast("bigint").alias("id"), "term")


def _lookup(dictionary: DataFrame, roles: list[str], term_col: str, id_col: str) -> DataFrame:
    return dictionary.where(F.col("role").isin(*roles)).select(F.col("term").alias(term_col), F.col("id").alias(id_col))


def encode(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Statements, repeated or not → (dictionary `role, id, term`, id triples `s, p, o`). Empty input is an error."""
    g, n = checkpoint_counted(distinct_rows(graph.select("s", "p", "o")))
    if n == 0:
        raise EmptyGraphError("the graph has no statement")
    roles = term_roles(g.select(F.col("s").alias("term")), g.select(F.col("o").alias("term")), g.select(F.col("p").alias("term")))
    dictionary = build_dictionary(roles)
    return dictionary, encode_triples(g, dictionary)


def encode_graphs(graphs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Encode many graphs at once: (graph, s, p, o) → (dictionary `graph, role, id, term`, id triples `graph, s, p, o`).

    Every graph gets what `encode` would give it alone: ids dense per section, in byte order of the terms. Statements
    may repeat, and are read several times; repeats go once they are ids, which are much shorter than terms.
    """
    g = graphs.select("graph", "s", "p", "o")
    node = lambda c: g.select("graph", F.col(c).alias("term"), F.lit(c == "s").alias("as_s"), F.lit(c == "o").alias("as_o"))
    flags = node("s").union(node("o")).groupBy("graph", "term").agg(F.max("as_s").alias("as_s"), F.max("as_o").alias("as_o"))
    role = F.when(F.col("as_s") & F.col("as_o"), SHARED).when(F.col("as_s"), SUBJECT).otherwise(OBJECT)
    roles = flags.select("graph", role.alias("role"), "term").union(g.select("graph", F.lit(PREDICATE), "p").distinct())
    numbered = number_rows(roles, ["term"], ["graph", "role"], shuffle_partitions(g.sparkSession), name="idx")
    shared, n_shared = checkpoint_counted(numbered.where(F.col("role") == SHARED).groupBy("graph").agg(F.count(F.lit(1)).alias("k")))
    base = F.when(F.col("role").isin(SUBJECT, OBJECT), F.coalesce("k", F.lit(0)) + 1).otherwise(1)
    dictionary = numbered.join(broadcast_if_small(shared, n_shared), "graph", "left").select("graph", "role", (F.col("idx") + base).alias("id"), "term")
    terms = lambda c, *kinds: dictionary.where(F.col("role").isin(*kinds)).select("graph", F.col("term").alias(c), F.col("id").alias(f"{c}_id"))
    ids = _join_predicates(g, terms("p", PREDICATE), ["graph", "p"]).drop("p")
    ids = look_up(ids, terms("s", SHARED, SUBJECT), ["graph", "s"]).drop("s")
    ids = look_up(ids, terms("o", SHARED, OBJECT), ["graph", "o"])
    return dictionary, distinct_rows(ids.select("graph", F.col("s_id").alias("s"), F.col("p_id").alias("p"), F.col("o_id").alias("o")))


def merge_terms(graph: DataFrame, same: str) -> tuple[DataFrame, DataFrame]:
    """Give all terms that `same` statements link one name, the smallest: (graph with those names, `node, component`).

    Links count in either direction and over any distance; literals link nothing and keep their text.
    """
    g = materialize(distinct_rows(graph.select("s", "p", "o")))
    used = (F.col("p") == same) & ~T.is_literal(F.col("o"))
    names = materialize(components(g.where(used).select(F.col("s").alias("a"), F.col("o").alias("b"))))
    name = lambda c: names.select(F.col("node").alias(c), F.col("component").alias(f"{c}_name"))
    renamed = look_up(look_up(g.where(~used), name("s"), "s", "left"), name("o"), "o", "left")
    return distinct_rows(renamed.select(F.coalesce("s_name", "s").alias("s"), "p", F.coalesce("o_name", "o").alias("o"))), names


def _join_predicates(rows: DataFrame, preds: DataFrame, on: str | list[str] = "p") -> DataFrame:
    """Join with the predicates' part of a dictionary, which is broadcast unless it is very large."""
    few = preds.limit(PREDICATE_BROADCAST_ROWS + 1).count() <= PREDICATE_BROADCAST_ROWS
    return rows.join(F.broadcast(preds), on) if few else look_up(rows, preds, on)


def encode_triples(graph: DataFrame, dictionary: DataFrame) -> DataFrame:
    ids = look_up(graph, _lookup(dictionary, [SHARED, SUBJECT], "s", "s_id"), "s")
    ids = _join_predicates(ids, _lookup(dictionary, [PREDICATE], "p", "p_id"))
    ids = look_up(ids, _lookup(dictionary, [SHARED, OBJECT], "o", "o_id"), "o")
    return ids.select(F.col("s_id").alias("s"), F.col("p_id").alias("p"), F.col("o_id").alias("o"))


def decode(dictionary: DataFrame, id_triples: DataFrame) -> DataFrame:
    """Id triples → term triples, looking ids up by id and section together."""
    subj = dictionary.where(F.col("role").isin(SHARED, SUBJECT)).select(F.col("id").alias("s"), F.col("term").alias("s_term"))
    pred = dictionary.where(F.col("role") == PREDICATE).select(F.col("id").alias("p"), F.col("term").alias("p_term"))
    obj = dictionary.where(F.col("role").isin(SHARED, OBJECT)).select(F.col("id").alias("o"), F.col("term").alias("o_term"))
    # An id stands for one term of its section, so distinct ids give distinct statements.
    found = look_up(_join_predicates(look_up(id_triples.distinct(), subj, "s"), pred), obj, "o")
    return found.select(F.col("s_term").alias("s"), F.col("p_term").alias("p"), F.col("o_term").alias("o"))


def merge_encoded(*encoded: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Merge separately encoded graphs from their dictionaries and id triples alone.

    Term roles are recomputed over the union (subject-only in one graph and object-only in another
    becomes shared), ids are renumbered, and each graph's ids are mapped old → term → new.
    """
    dicts = None
    for i, (d, _) in enumerate(encoded):
        tagged = d.withColumn("part", F.lit(i))
        dicts = tagged if dicts is None else dicts.unionByName(tagged)
    dicts = materialize(dicts)
    subj = dicts.where(F.col("role").isin(SHARED, SUBJECT)).select("term")
    obj = dicts.where(F.col("role").isin(SHARED, OBJECT)).select("term")
    pred = dicts.where(F.col("role") == PREDICATE).select("term")
    merged = build_dictionary(term_roles(subj, obj, pred))
    new_so = merged.where(F.col("role") != PREDICATE).select("term", F.col("id").alias("new_id"))
    new_p = merged.where(F.col("role") == PREDICATE).select("term", F.col("id").alias("new_id"))
    triples_out = None
    for i, (d, ids) in enumerate(encoded):
        d_so = d.where(F.col("role") != PREDICATE)
        d_p = d.where(F.col("role") == PREDICATE)
        s_map = d_so.where(F.col("role").isin(SHARED, SUBJECT)).join(new_so, "term").select(F.col("id").alias("s"), F.col("new_id").alias("ns"))
        o_map = d_so.where(F.col("role").isin(SHARED, OBJECT)).join(new_so, "term").select(F.col("id").alias("o"), F.col("new_id").alias("no"))
        p_map = d_p.join(new_p, "term").select(F.col("id").alias("p"), F.col("new_id").alias("np"))
        mapped = ids.join(s_map, "s").join(p_map, "p").join(o_map, "o").select(
            F.col("ns").alias("s"), F.col("np").alias("p"), F.col("no").alias("o")
        )
        triples_out = mapped if triples_out is None else triples_out.unionByName(mapped)
    return merged, triples_out.distinct()


def select(bindings: DataFrame, variables: list[str] | None = None, distinct: bool = False, order_by: list[str] | None = None,
           offset: int = 0, limit: int | None = None) -> DataFrame:
    """Projection, distinct, ordering (unbound, blank, IRI, literal; numbers by value, others by text), offset and limit.

    With ordering and a limit the top rows are taken with a bounded sort (at most offset + limit rows
    per task); `pos` numbers the returned rows in order.
    """
    b = bindings.select(*(variables or bindings.columns))
    if distinct:
        b = b.distinct()
    if not order_by:
        if limit is not None or offset:
            raise ValueError("paging needs an order")
        return b
    keys = []
    for v in order_by:
        desc = v.startswith("-")
        name = v[1:] if desc else v
        keys += [key.desc() if desc else key.asc() for key in term_order(F.col(name))]
    if limit is not None:
        from pyspark.sql.window import Window

        top = b.orderBy(*keys).limit(offset + limit)
        numbered = top.withColumn("pos", (F.row_number().over(Window.orderBy(*keys)) - 1).cast("bigint"))
        return numbered.where(F.col("pos") >= offset)
    if offset:
        return b.orderBy(*keys).offset(offset)
    return b.orderBy(*keys)


def bind(bindings: DataFrame, var: str, expr: Column) -> DataFrame:
    """Extend each binding with a new variable; an expression error leaves it unbound (NULL)."""
    return bindings.withColumn(var, expr)


def values(bindings: DataFrame, rows: list[dict], max_broadcast_rows: int = 100_000) -> DataFrame:
    """Join with inline rows of terms (an unbound value is NULL and matches anything)."""
    spark = bindings.sparkSession
    names = sorted({k for r in rows for k in r})
    table = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ", ".join(f"{n} string" for n in names))
    shared = [n for n in names if n in bindings.columns]
    cond = None
    for n in shared:
        c = table[n].isNull() | bindings[n].isNull() | (bindings[n] == table[n])
        cond = c if cond is None else cond & c
    right = F.broadcast(table) if len(rows) <= max_broadcast_rows else table
    joined = bindings.join(right, cond, "inner") if cond is not None else bindings.crossJoin(right)
    out = [F.coalesce(bindings[n], table[n]).alias(n) if n in shared else (bindings[n] if n in bindings.columns else table[n]) for n in
           list(dict.fromkeys(bindings.columns + names))]
    return joined.select(*out)


def where_term(bindings: DataFrame, var: str, kind: str | None = None, lang: str | None = None, datatype: str | None = None) -> DataFrame:
    """Keep bindings whose term is of a kind ('iri', 'blank', 'literal'), language or datatype; type errors drop the row."""
    t = F.col(var)
    cond = t.isNotNull()
    if kind == "iri":
        cond = cond & T.is_iri(t)
    elif kind == "blank":
        cond = cond & T.is_blank(t)
    elif kind == "literal":
        cond = cond & T.is_literal(t)
    if lang is not None:
        cond = cond & (T.language(t) == lang.lower())
    if datatype is not None:
        cond = cond & (T.datatype(t) == datatype)
    return bindings.where(cond)


def numeric_value(t: Column) -> Column:
    """Number of a numeric literal (integer, decimal, double, float), else NULL."""
    dt = T.datatype(t)
    xsd = T.NAMESPACES["xsd"]
    numeric = dt.isin(*[xsd + n for n in ("integer", "decimal", "double", "float", "int", "long", "short", "byte",
                                           "nonNegativeInteger", "positiveInteger", "negativeInteger", "nonPositiveInteger")])
    return F.when(numeric, T.lexical_form(t).try_cast("double"))


def aggregate(bindings: DataFrame, by: list[str], aggs: dict[str, tuple[str, str]]) -> DataFrame:
    """Group and aggregate: `aggs` maps an output name to (function, variable) with function one of
    count, count_distinct, sum, avg, min, max, group_concat. Numbers are taken from numeric literals; min and max follow the order of `select`."""
    exprs = []
    for out, (fn, var) in aggs.items():
        c = F.col(var)
        if fn == "count":
            e = F.count(c) if var != "*" else F.count(F.lit(1))
        elif fn == "count_distinct":
            e = F.count_distinct(c)
        elif fn in ("sum", "avg"):
            e = getattr(F, fn)(numeric_value(c))
        elif fn in ("min", "max"):
            kind, number, text = term_order(c)
            order = F.struct(kind.alias("kind"), number.alias("number"), text.alias("term"))
            e = getattr(F, fn)(F.when(c.isNotNull(), order))["term"]
        elif fn == "group_concat":
            e = F.array_join(F.array_sort(F.collect_list(T.unescape_lexical(F.coalesce(T.lexical_form(c), T.iri_text(c), c)))), " ")
        else:
            raise ValueError(f"unknown aggregate: {fn}")
        exprs.append(e.alias(out))
    return bindings.groupBy(*by).agg(*exprs)


def construct(bindings: DataFrame, templates: list[tuple[str, str, str]]) -> DataFrame:
    """New statements from bindings: each template position is '?var' or a term; templates with an
    unbound position, a literal subject or a non-IRI predicate are skipped. Distinct (s, p, o)."""

    def pos(spec: str) -> Column:
        return F.col(spec[1:]) if spec.startswith("?") else F.lit(spec)

    out = None
    for s, p, o in templates:
        rows = bindings.select(pos(s).alias("s"), pos(p).alias("p"), pos(o).alias("o")).where(
            F.col("s").isNotNull() & F.col("p").isNotNull() & F.col("o").isNotNull() & ~T.is_literal(F.col("s")) & T.is_iri(F.col("p"))
        )
        out = rows if out is None else out.unionByName(rows)
    return out.distinct()


def ask(bindings: DataFrame) -> DataFrame:
    """One row: whether there is any binding (stops after the first)."""
    return bindings.limit(1).agg((F.count(F.lit(1)) > 0).alias("answer"))


def describe(graph: DataFrame, terms: DataFrame) -> DataFrame:
    """All statements whose subject is one of `terms(term)`."""
    return graph.join(terms.select(F.col("term").alias("s")).distinct(), "s", "left_semi")
