"""Physical plan checks: filters and columns reach the scan, no Python in JVM-only jobs."""

from pyspark.sql import functions as F

from brickyard.operators import components, graph
from brickyard.plans import catalog_jobs, graph_jobs, ledger_jobs, snapshot_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_jvm_jobs(spark, sf_dir):
    for fn in (graph_jobs.parse_rdf_lines, graph_jobs.match_chain_pattern, ledger_jobs.refresh_load_ledger, snapshot_jobs.snapshot_diff,
               catalog_jobs.parse_dir_manifests, catalog_jobs.normalize_repo_urls):
        text = plan_text(fn(spark, sf_dir))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "PythonUDF" not in text, fn.__name__


def test_scans_prune_columns_and_push_filters(spark, sf_dir):
    text = plan_text(snapshot_jobs.check_stores(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(store), EqualTo(store,brick-cache)]" in text
    assert "body" not in text.split("ReadSchema")[1].split("\n")[0]
    text = plan_text(graph_jobs.match_type_instances(spark, sf_dir))
    assert "StringContains(line" in text


def test_lock_parsing_is_the_only_python_step(spark, sf_dir):
    text = plan_text(catalog_jobs.stage_files(spark, sf_dir))
    assert text.count("ArrowEvalPython") == 1


def test_statements_are_not_sorted_to_look_up_their_terms(spark, sf_dir):
    merged = graph_jobs.merge_same_entities(spark, sf_dir)
    text = plan_text(merged)
    assert text.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in text


def test_decoding_neither_sorts_statements_nor_groups_their_terms(spark, sf_dir):
    text = plan_text(graph_jobs.decode_graph(spark, sf_dir))
    assert text.count("ShuffledHashJoin") == 4 and "SortMergeJoin" not in text
    assert "HashAggregate(keys=[s_term" not in text


def test_few_links_are_grouped_without_shuffles(spark, monkeypatch):
    rounds, settle = [], components.settle

    def watched(links):
        rounds.append(plan_text(links.distinct()))
        return settle(links)

    monkeypatch.setattr(components, "settle", watched)
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") * 7 % 311).alias("b"))
    few = {tuple(r) for r in components.components(links).collect()}
    assert len(rounds) > 1 and not any("hashpartitioning" in text for text in rounds[1:])
    monkeypatch.setattr(components, "FEW_LINKS", 0)
    assert {tuple(r) for r in components.components(links).collect()} == few


def test_many_graphs_shuffle_repeated_statements_as_ids(spark):
    rows = [("g", "<a>", "<p>", "<b>"), ("g", "<a>", "<p>", "<b>"), ("g", "<b>", "<p>", '"x"'), ("h", "<b>", "<p>", "<b>")]
    dictionary, ids = graph.encode_graphs(spark.createDataFrame(rows, "graph string, s string, p string, o string"))
    assert "SortMergeJoin" not in plan_text(ids)
    assert sorted(map(tuple, ids.collect())) == [("g", 1, 1, 2), ("g", 2, 1, 1), ("h", 1, 1, 1)]
    assert {tuple(r) for r in dictionary.where("graph = 'g' and role != 'predicate'").collect()} == {
        ("g", "shared", 1, "<b>"), ("g", "subject", 2, "<a>"), ("g", "object", 2, '"x"')}
