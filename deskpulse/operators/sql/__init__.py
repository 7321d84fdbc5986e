"""Reference SQL (DuckDB dialect) stating what the ticket queries return.

Each ``<query>.sql`` file runs over views named after the source tables
(``incidents``, ``breach_scores``, ...). Shared common table expressions are
written once below and spliced in where a file says ``{{NAME}}``.
"""

from __future__ import annotations

from pathlib import Path

from deskpulse.operators.cleaning import CLEAN_TICKETS_CTE

_HERE = Path(__file__).parent

# Latest published breach score per trimmed ticket number.
LATEST_SCORES_CTE = """
latest_scores AS (
  SELECT ticket_id, actual, probability, risk_pct, run_ts FROM (
    SELECT trim(ticket_id) AS ticket_id, actual, probability, risk_pct, run_ts,
           row_number() OVER (PARTITION BY trim(ticket_id)
             ORDER BY run_ts DESC, probability DESC, risk_pct DESC NULLS LAST,
                      actual DESC NULLS LAST) AS _rn
    FROM breach_scores) WHERE _rn = 1
)"""

# Latest published daily forecast per date and horizon.
LATEST_FORECASTS_CTE = """
latest_forecasts AS (
  SELECT forecast_date, horizon, predicted, actual, run_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY forecast_date, horizon
      ORDER BY run_ts DESC, predicted DESC, actual DESC NULLS LAST) AS _rn
    FROM volume_forecasts) WHERE _rn = 1
)"""

# Latest duration prediction per ticket.
LATEST_DURATIONS_CTE = """
latest_durations AS (
  SELECT ticket_id, actual_s, predicted_s, run_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id
      ORDER BY run_ts DESC, predicted_s DESC NULLS LAST) AS _rn
    FROM duration_predictions) WHERE _rn = 1
)"""

# Latest regime (inner) and theme (left) label per clean ticket.
LABELS_CTE = """
label_rows AS (
  SELECT trim(ticket_id) AS ticket_id, kind, cluster, cluster_name,
         row_number() OVER (PARTITION BY kind, trim(ticket_id)
           ORDER BY run_ts DESC, cluster DESC, cluster_name DESC NULLS LAST) AS _rn
  FROM ticket_clusters
),
labels AS (
  SELECT c.ticket_id, r.cluster AS regime_cluster,
         coalesce(r.cluster_name, 'regime_' || CAST(r.cluster AS VARCHAR)) AS regime_name,
         t.cluster AS theme_cluster
  FROM clean c
  JOIN label_rows r ON r.ticket_id = c.ticket_id AND r.kind = 'regime' AND r._rn = 1
  LEFT JOIN label_rows t ON t.ticket_id = c.ticket_id AND t.kind = 'theme' AND t._rn = 1
)"""

# Clean tickets with their latest theme label, whether or not they have a regime label.
THEMED_CTE = """
themed AS (
  SELECT c.*, t.cluster AS theme_cluster FROM clean c JOIN (
    SELECT trim(ticket_id) AS ticket_id, cluster,
           row_number() OVER (PARTITION BY trim(ticket_id) ORDER BY run_ts DESC, cluster) AS _rn
    FROM ticket_clusters WHERE kind = 'theme') t ON t.ticket_id = c.ticket_id AND t._rn = 1
)"""

# Per configuration item in opening order: previous opening and next opening.
GAPS_CTE = """
gaps AS (
  SELECT ticket_id, config_item, opened_at, resolved_at, opened_by, has_resolution, team,
         product,
         (epoch_us(opened_at) - epoch_us(lag(opened_at) OVER w)) / 3600000000.0 AS gap_prev_h,
         (epoch_us(lead(opened_at) OVER w) - epoch_us(resolved_at)) / 3600000000.0 AS to_next_h
  FROM clean WHERE trim(config_item) <> 'SEM_IC'
  WINDOW w AS (PARTITION BY config_item ORDER BY opened_at, ticket_id)
)"""

SNIPPETS = {
    "CLEAN": CLEAN_TICKETS_CTE,
    "LATEST_SCORES": LATEST_SCORES_CTE,
    "LATEST_FORECASTS": LATEST_FORECASTS_CTE,
    "LATEST_DURATIONS": LATEST_DURATIONS_CTE,
    "LABELS": LABELS_CTE,
    "THEMED": THEMED_CTE,
    "GAPS": GAPS_CTE,
}


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name`` with its shared expressions filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    for key, value in SNIPPETS.items():
        text = text.replace("{{" + key + "}}", value)
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
