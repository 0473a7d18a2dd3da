"""Reference SQL (DuckDB dialect) for queries whose result plain SQL over the input tables can state.

Standalone statements live in `sql/<query>.sql` beside this module. Reports over the current load
ledger are stated below as queries over the ledger statement, which they wrap as a CTE. Tests run
every statement with DuckDB over the same Parquet tables and compare the results with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Report time of the ledger reports: 2024-07-01T00:00:00Z in epoch seconds.
_NOW = 1719792000
_DURATION = f"coalesce(completed_at, failed_at, {_NOW}) - coalesce(started_at, submitted_at, 0)"

# Ledger reports, each a SELECT over the CTE `ledger`.
LEDGER_REPORT_SQL = {
    "active_jobs": "SELECT * FROM ledger WHERE status IN ('queued', 'running', 'LOAD_IN_QUEUE', 'LOAD_IN_PROGRESS')",
    "remove_failed_jobs": "SELECT * FROM ledger WHERE status IS DISTINCT FROM 'failed'",
    "expire_jobs": (
        "SELECT * FROM ledger WHERE coalesce(completed_at, failed_at, submitted_at) IS NULL "
        f"OR coalesce(completed_at, failed_at, submitted_at) = 0 OR coalesce(completed_at, failed_at, submitted_at) >= {_NOW - 2592000}"
    ),
    "status_counts": "SELECT status, count(*) AS jobs FROM ledger GROUP BY status",
    "export_completed_jobs": f"SELECT load_id, source_uri, graph_uri, status, ({_DURATION})::BIGINT AS duration FROM ledger WHERE status = 'completed'",
    "failed_load_errors": (
        "SELECT error_details, count(*) AS jobs, count(DISTINCT source_uri) AS sources FROM ledger WHERE status = 'failed' GROUP BY error_details"
    ),
    "load_outcomes_by_day": (
        "SELECT day, sum(c)::BIGINT AS completed, sum(f)::BIGINT AS failed, sum(r)::BIGINT AS records_loaded FROM ("
        " SELECT CAST(to_timestamp(completed_at) AT TIME ZONE 'UTC' AS DATE) AS day, 1 AS c, 0 AS f, coalesce(loaded_records, 0) AS r"
        " FROM ledger WHERE status = 'completed' AND completed_at IS NOT NULL AND completed_at <> 0"
        " UNION ALL"
        " SELECT CAST(to_timestamp(failed_at) AT TIME ZONE 'UTC' AS DATE) AS day, 0, 1, 0"
        " FROM ledger WHERE status = 'failed' AND failed_at IS NOT NULL AND failed_at <> 0) GROUP BY day"
    ),
    "job_metrics": (
        "SELECT load_id, source_uri, graph_uri,"
        " (CASE WHEN coalesce(total_records, 0) = 0 OR coalesce(loaded_records, 0) = 0 THEN 0"
        "  ELSE floor((loaded_records::DOUBLE / total_records::DOUBLE) * 100) END)::BIGINT AS progress,"
        f" ({_DURATION})::BIGINT AS duration,"
        " coalesce(status IN ('queued', 'running'), false) AS is_active,"
        " coalesce(status IN ('completed', 'failed'), false) AS is_finished,"
        " concat_ws(', ', 'Load ID: ' || load_id, 'Status: ' || coalesce(status, ''),"
        "  CASE WHEN coalesce(repo, '') NOT IN ('', '0') AND coalesce(file_path, '') NOT IN ('', '0')"
        "       THEN 'File: ' || repo || '/' || file_path ELSE 'Source: ' || coalesce(source_uri, '') END,"
        "  CASE WHEN coalesce(graph_uri, '') <> '' THEN 'Graph: ' || graph_uri END,"
        "  CASE WHEN status = 'running' AND coalesce(total_records, 0) <> 0 THEN 'Progress: ' ||"
        "   (CASE WHEN coalesce(loaded_records, 0) = 0 THEN 0 ELSE floor((loaded_records::DOUBLE / total_records::DOUBLE) * 100) END)::BIGINT || '%' END,"
        "  CASE WHEN status = 'failed' AND coalesce(error_details, '') <> '' THEN 'Error: ' || error_details END) AS summary"
        " FROM ledger"
    ),
}


def reference_sql() -> dict[str, str]:
    out = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    ledger = out["refresh_load_ledger"]
    body = "\n".join(line for line in ledger.splitlines() if not line.startswith("--"))
    for name, select in LEDGER_REPORT_SQL.items():
        out[name] = f"WITH ledger AS (\n{body}\n)\n{select}"
    return out
