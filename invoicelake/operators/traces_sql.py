"""Independent SQL (DuckDB dialect) for the trace and metadata-object jobs."""

from __future__ import annotations

_DISTINCT_TRACES = "t AS (SELECT * FROM agent_traces QUALIFY row_number() OVER (PARTITION BY trace_id) = 1)"
_STEPS = (
    _DISTINCT_TRACES
    + ", s AS (SELECT trace_id, case_id, unnest(steps) AS st FROM t)"
    + ", steps AS (SELECT trace_id, case_id, st.step_number AS step_number, st.tool_name AS tool_name, "
    + "st.success AS success, st.duration_ms AS duration_ms, st.arguments AS arguments, st.output AS output FROM s)"
)

TRACE_STEPS_SQL = f"""WITH {_STEPS}
SELECT trace_id, case_id, step_number, tool_name, success, duration_ms,
  CASE WHEN json_valid(arguments) AND json_type(arguments) = 'OBJECT'
       THEN list_sort(json_keys(arguments)) ELSE []::VARCHAR[] END AS argument_keys
FROM steps"""

TOOL_LATENCY_SQL = f"""WITH {_STEPS}
SELECT tool_name, count(*) AS calls, count(*) FILTER (WHERE NOT success) AS failures,
  quantile_cont(duration_ms, 0.5) AS p50_ms, quantile_cont(duration_ms, 0.95) AS p95_ms,
  max(duration_ms) AS max_ms
FROM steps GROUP BY tool_name"""

METRIC_QUERY_FAILURES_SQL = f"""WITH {_STEPS}, m AS (SELECT * FROM steps WHERE tool_name = 'metric_query'),
f AS (SELECT CASE WHEN lower(coalesce(output, '')) LIKE '%lock%' THEN 'lock'
                  WHEN lower(coalesce(output, '')) LIKE '%invalid%' OR lower(coalesce(output, '')) LIKE '%not valid%'
                  THEN 'plan_rejected' ELSE 'other' END AS cause FROM m WHERE NOT success)
SELECT cause, count(*) AS failures, count(*) / (SELECT count(*) FROM m) AS share FROM f GROUP BY cause"""

QUESTION_LATENCY_SQL = f"""WITH {_DISTINCT_TRACES}
SELECT trace_id, cast(epoch_us(finished_at) - epoch_us(started_at) AS DOUBLE) / 1000.0 AS total_ms,
  cast(coalesce((SELECT sum(x.duration_ms) FROM unnest(steps) AS u(x)), 0) AS DOUBLE) AS tool_ms,
  cast(coalesce(len(steps), 0) AS INTEGER) AS steps, status
FROM t"""

_LATEST = "o AS (SELECT * FROM semantic_objects QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY load_seq DESC) = 1)"

DEDUPE_SEMANTIC_OBJECTS_SQL = f"WITH {_LATEST} SELECT object_id, load_seq, object_type, name, text FROM o"

METRIC_CATALOG_SQL = f"""WITH {_LATEST},
d AS (SELECT unnest(metrics) AS metric, name AS dimension FROM o WHERE object_type = 'dimension')
SELECT DISTINCT metric, dimension FROM d
WHERE metric IN (SELECT name FROM o WHERE object_type = 'metric')"""
