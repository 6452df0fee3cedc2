"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each constant is a complete query over the dataset tables registered as views
under their own names.  The statistics use the same series as the Spark
expressions, written independently: the Student-t probability with ``lgamma``
coefficients and quantiles by a recursive bisection.
"""

from __future__ import annotations

# Student-t central probability A(theta | v) for integer v, with o = v % 2 and h = o / 2.
_T_SUM = (
    "coalesce(list_sum(list_transform(range({v} // 2), lambda j: "
    "pow(cos({th}), 2 * j + ({v} % 2)) * exp(lgamma(j + 0.5 + ({v} % 2) / 2) - lgamma(0.5 + ({v} % 2) / 2) "
    "+ lgamma(1 + ({v} % 2) / 2) - lgamma(j + 1 + ({v} % 2) / 2)))), 0)"
)
_T_CENTRAL = (
    "(CASE WHEN {v} % 2 = 1 THEN (2 / pi()) * ({th} + sin({th}) * " + _T_SUM + ") "
    "ELSE sin({th}) * " + _T_SUM + " END)"
)


def _tp(x: str, v: str) -> str:
    th = f"atan(abs({x}) / sqrt({v}))"
    central = _T_CENTRAL.format(v=v, th=th)
    return f"(CASE WHEN {v} >= 1 AND {x} IS NOT NULL THEN greatest(0.0, least(1.0, 1 - {central})) END)"


def _phi(x: str) -> str:
    xc = f"greatest(-8.0, least(8.0, {x}))"
    term = (
        f"CASE WHEN {xc} = 0 THEN 0.0 ELSE sign({xc}) * exp((2 * j + 1) * ln(abs({xc})) - lgamma(2 * j + 2) "
        f"+ j * ln(2.0) + lgamma(j + 1)) END"
    )
    series = f"list_sum(list_transform(range(151), lambda j: {term}))"
    return f"(CASE WHEN {x} IS NOT NULL THEN greatest(0.0, least(1.0, 0.5 + exp(-{xc} * {xc} / 2) / sqrt(2 * pi()) * {series})) END)"


_MID = "((lo + hi) / 2)"

# Bisection tables: t quantiles per distinct (v, alpha) and normal quantiles per alpha.
_QUANTILE_CTES = f"""
tq_bis(v, alpha, it, lo, hi) AS (
  SELECT DISTINCT v, alpha, 0, 0.0::DOUBLE, pi() / 2 FROM need_t WHERE v >= 1 AND alpha > 0 AND alpha < 1
  UNION ALL
  SELECT v, alpha, it + 1,
    CASE WHEN {_T_CENTRAL.format(v='v', th=_MID)} < 1 - alpha THEN {_MID} ELSE lo END,
    CASE WHEN {_T_CENTRAL.format(v='v', th=_MID)} < 1 - alpha THEN hi ELSE {_MID} END
  FROM tq_bis WHERE it < 52
),
tq AS (SELECT v, alpha, sqrt(v) * tan((lo + hi) / 2) AS tq FROM tq_bis WHERE it = 52),
z_bis(alpha, it, lo, hi) AS (
  SELECT DISTINCT alpha, 0, -8.5::DOUBLE, 8.5::DOUBLE FROM need_t WHERE alpha > 0 AND alpha < 1
  UNION ALL
  SELECT alpha, it + 1,
    CASE WHEN {_phi(_MID)} < 1 - alpha / 2 THEN {_MID} ELSE lo END,
    CASE WHEN {_phi(_MID)} < 1 - alpha / 2 THEN hi ELSE {_MID} END
  FROM z_bis WHERE it < 56
),
zq AS (SELECT alpha, (lo + hi) / 2 AS z FROM z_bis WHERE it = 56)
"""

# Clean events, resolved arms, the daily panel, period flags and moments of market experiments.
MARKET_PANEL_CTES = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, amount DESC NULLS LAST,
    event_ts DESC, market_id DESC NULLS LAST, metric_name DESC NULLS LAST, channel DESC NULLS LAST) AS rn
  FROM metric_events
),
kept AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
checked AS (
  SELECT k.*, CASE
    WHEN k.market_id IS NULL OR k.market_id NOT IN (SELECT market_id FROM geo_markets) THEN 'market'
    WHEN coalesce(lower(trim(k.metric_name)) IN ('revenue', 'orders', 'sessions', 'signups'), false) = false THEN 'metric'
    WHEN k.amount IS NULL OR isnan(k.amount) OR isinf(k.amount) THEN 'amount' END AS reason
  FROM kept k
),
clean AS (
  SELECT event_id, event_ts, CAST(event_ts AS DATE) AS event_day, ingested_at, market_id,
    lower(trim(metric_name)) AS metric_name, amount, channel
  FROM checked WHERE reason IS NULL
),
arms_norm AS (
  SELECT experiment_id, market_id, assigned_at,
    CASE WHEN lower(trim(arm)) IN ('control', 'control group') THEN 'control'
         WHEN lower(trim(arm)) IN ('test', 'test group') THEN 'test' END AS arm
  FROM experiment_arms
),
rec AS (SELECT * FROM arms_norm WHERE arm IS NOT NULL),
latest AS (
  SELECT r.* FROM rec r
  JOIN (SELECT experiment_id, market_id, max(assigned_at) AS t FROM rec GROUP BY 1, 2) m
    ON r.experiment_id = m.experiment_id AND r.market_id = m.market_id AND r.assigned_at = m.t
),
resolved AS (
  SELECT experiment_id, market_id, min(arm) AS arm FROM latest GROUP BY 1, 2 HAVING min(arm) = max(arm)
),
daily AS (
  SELECT market_id, metric_name, event_day AS date, sum(CAST(amount AS DECIMAL(18, 6))) AS amount
  FROM clean GROUP BY 1, 2, 3
),
assign AS (
  SELECT r.experiment_id, r.market_id, r.arm, e.metric_name AS exp_metric,
    least(e.pre_start, e.pre_end, e.exp_start, e.exp_end) AS lo,
    greatest(e.pre_start, e.pre_end, e.exp_start, e.exp_end) AS hi
  FROM resolved r JOIN geo_experiments e USING (experiment_id)
),
panel AS (
  SELECT a.experiment_id, d.date,
    CAST(sum(CASE WHEN a.arm = 'control' THEN d.amount END) AS DOUBLE) AS control,
    CAST(sum(CASE WHEN a.arm = 'test' THEN d.amount END) AS DOUBLE) AS test
  FROM daily d JOIN assign a
    ON d.market_id = a.market_id AND d.metric_name = a.exp_metric AND d.date BETWEEN a.lo AND a.hi
  GROUP BY 1, 2
),
complete AS (SELECT * FROM panel WHERE control IS NOT NULL AND test IS NOT NULL),
design AS (
  SELECT experiment_id, pre_start, pre_end, exp_start, exp_end, coalesce(alpha, 0.05) AS alpha, alpha AS raw_alpha
  FROM geo_experiments
),
flagged AS (
  SELECT c.experiment_id, c.date, c.control, c.test,
    c.date BETWEEN d.pre_start AND d.pre_end AS in_pre,
    c.date BETWEEN d.exp_start AND d.exp_end AS in_exp
  FROM complete c JOIN design d USING (experiment_id)
),
agg AS (
  SELECT experiment_id,
    count(*) FILTER (WHERE in_pre) AS n0, count(*) FILTER (WHERE in_exp) AS n1,
    avg(control) FILTER (WHERE in_pre) AS m_c0, avg(test) FILTER (WHERE in_pre) AS m_t0,
    avg(control) FILTER (WHERE in_exp) AS m_c1, avg(test) FILTER (WHERE in_exp) AS m_t1,
    var_samp(control) FILTER (WHERE in_pre) AS s_c0, var_samp(test) FILTER (WHERE in_pre) AS s_t0,
    var_samp(control) FILTER (WHERE in_exp) AS s_c1, var_samp(test) FILTER (WHERE in_exp) AS s_t1,
    var_pop(control) FILTER (WHERE in_pre) AS p_c0, var_pop(test) FILTER (WHERE in_pre) AS p_t0,
    var_pop(control) FILTER (WHERE in_exp) AS p_c1, var_pop(test) FILTER (WHERE in_exp) AS p_t1,
    avg(test - control) FILTER (WHERE in_pre) AS md0, avg(test - control) FILTER (WHERE in_exp) AS md1,
    var_samp(test - control) FILTER (WHERE in_pre) AS sd0, var_samp(test - control) FILTER (WHERE in_exp) AS sd1
  FROM flagged GROUP BY 1
),
moments AS (
  SELECT d.experiment_id, d.alpha, d.raw_alpha, coalesce(a.n0, 0) AS n0, coalesce(a.n1, 0) AS n1,
    a.* EXCLUDE (experiment_id, n0, n1)
  FROM design d LEFT JOIN agg a USING (experiment_id)
)
"""

EVENT_INGEST_DEDUP_SQL = f"""
WITH {MARKET_PANEL_CTES}
SELECT event_id, event_ts, event_day, ingested_at, market_id, metric_name, amount, channel FROM clean
"""

ARM_ASSIGNMENT_RESOLUTION_SQL = f"WITH {MARKET_PANEL_CTES} SELECT experiment_id, market_id, arm FROM resolved"

BUILD_PANEL_SQL = f"WITH {MARKET_PANEL_CTES} SELECT experiment_id, date, control, test FROM panel"

SPLIT_PERIODS_SQL = f"WITH {MARKET_PANEL_CTES} SELECT experiment_id, date, control, test, in_pre, in_exp FROM flagged"

ORDER_SERIES_SQL = f"""
WITH {MARKET_PANEL_CTES}
SELECT experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY date, control, test) - 1 AS row_index,
  date, control, test
FROM complete
"""

PERIOD_MOMENTS_SQL = f"""
WITH {MARKET_PANEL_CTES}
SELECT experiment_id, n0, n1, m_c0, m_t0, m_c1, m_t1, s_c0, s_t0, s_c1, s_t1, p_c0, p_t0, p_c1, p_t1 FROM moments
"""

PERIOD_GAPS_SQL = f"WITH {MARKET_PANEL_CTES} SELECT experiment_id, m_t0 - m_c0 AS pre_diff, m_t1 - m_c1 AS exp_diff FROM moments"

BASELINE_RATIO_SQL = f"""
WITH {MARKET_PANEL_CTES}
SELECT experiment_id, CASE WHEN m_c0 > 0 THEN m_t0 / m_c0 ELSE 1.0 END AS rho FROM moments WHERE n0 > 0
"""

PAIRED_DIFFERENCES_SQL = f"""
WITH {MARKET_PANEL_CTES}
SELECT experiment_id, 'pre' AS period, n0 AS n, md0 AS mean_diff, CASE WHEN n0 >= 2 THEN sqrt(sd0 / n0) END AS se
FROM moments WHERE n0 > 0
UNION ALL
SELECT experiment_id, 'exp', n1, md1, CASE WHEN n1 >= 2 THEN sqrt(sd1 / n1) END FROM moments WHERE n1 > 0
"""

BASELINE_ADJUST_SQL = f"""
WITH {MARKET_PANEL_CTES}
SELECT f.experiment_id, f.date, f.control - m.m_c0 AS control_adj, f.test - m.m_t0 AS test_adj
FROM flagged f JOIN moments m USING (experiment_id) WHERE f.in_exp AND m.n0 > 0
"""

COUNTERFACTUAL_SQL = f"""
WITH {MARKET_PANEL_CTES}
SELECT f.experiment_id, f.date, f.control * (CASE WHEN m.m_c0 > 0 THEN m.m_t0 / m.m_c0 ELSE 1.0 END) AS counterfactual
FROM flagged f JOIN moments m USING (experiment_id) WHERE m.n0 > 0
"""

DAILY_LIFT_SQL = f"""
WITH {MARKET_PANEL_CTES},
cf AS (
  SELECT f.experiment_id, f.date, f.test,
    f.control * (CASE WHEN m.m_c0 > 0 THEN m.m_t0 / m.m_c0 ELSE 1.0 END) AS counterfactual
  FROM flagged f JOIN moments m USING (experiment_id) WHERE m.n0 > 0
)
SELECT experiment_id, date,
  CASE WHEN counterfactual <> 0 AND isfinite(100 * (test - counterfactual) / counterfactual)
       THEN 100 * (test - counterfactual) / counterfactual END AS pct_dev
FROM cf
"""

SYNTHETIC_SERIES_SQL = f"""
WITH {MARKET_PANEL_CTES} SELECT experiment_id, date, control AS synthetic, test FROM flagged WHERE in_exp
"""

BAYES_PRIORS_SQL = f"""
WITH {MARKET_PANEL_CTES}
SELECT experiment_id, 'control' AS arm, m_c0 AS prior_mean, sqrt(p_c0) AS prior_sd, sqrt(p_c0) > 0 AS valid
FROM moments WHERE n0 > 0
UNION ALL
SELECT experiment_id, 'test', m_t0, sqrt(p_t0), sqrt(p_t0) > 0 FROM moments WHERE n0 > 0
"""

DESIGN_VALIDATION_SQL = f"""
WITH {MARKET_PANEL_CTES},
counts AS (
  SELECT experiment_id, count(*) FILTER (WHERE arm = 'control') AS n_control, count(*) FILTER (WHERE arm = 'test') AS n_test
  FROM resolved GROUP BY 1
)
SELECT m.experiment_id,
  CASE WHEN m.raw_alpha IS NOT NULL AND NOT (m.raw_alpha > 0 AND m.raw_alpha < 1) THEN 'invalid alpha'
       WHEN coalesce(c.n_control, 0) = 0 THEN 'no control markets'
       WHEN coalesce(c.n_test, 0) = 0 THEN 'no test markets'
       WHEN m.n0 = 0 THEN 'empty pre-period'
       WHEN m.n1 = 0 THEN 'empty experiment period'
       ELSE 'ok' END AS status,
  m.n0 AS n_pre, m.n1 AS n_exp
FROM moments m LEFT JOIN counts c USING (experiment_id)
"""

PARALLEL_TRENDS_CHECK_SQL = f"""
WITH {MARKET_PANEL_CTES},
pre AS (
  SELECT f.experiment_id, f.date, CAST(datediff('day', d.pre_start, f.date) AS DOUBLE) AS x, f.test - f.control AS gap
  FROM flagged f JOIN design d USING (experiment_id) WHERE f.in_pre
)
SELECT experiment_id, count(*) AS n, regr_slope(gap, x) AS slope, regr_intercept(gap, x) AS intercept
FROM pre GROUP BY 1 HAVING count(DISTINCT date) >= 2
"""

TWO_SAMPLE_TTEST_SQL = f"""
WITH {MARKET_PANEL_CTES},
periods AS (
  SELECT experiment_id, 'pre' AS period, n0 AS n, m_t0 - m_c0 AS diff, s_t0 + s_c0 AS pooled FROM moments WHERE n0 >= 2
  UNION ALL
  SELECT experiment_id, 'exp', n1, m_t1 - m_c1, s_t1 + s_c1 FROM moments WHERE n1 >= 2
),
stat AS (SELECT *, CASE WHEN pooled > 0 THEN diff / sqrt(pooled / n) END AS statistic, 2 * n - 2 AS df FROM periods)
SELECT experiment_id, period, statistic, df,
  CASE WHEN pooled > 0 THEN {_tp('statistic', 'df')} WHEN diff <> 0 THEN 0.0 END AS p_value
FROM stat
"""

DID_SQL = f"""
WITH RECURSIVE {MARKET_PANEL_CTES},
base AS (
  SELECT experiment_id, alpha, n0, n1,
    (m_t1 - m_c1) - (m_t0 - m_c0) AS estimate,
    sqrt((s_t0 + s_c0) / n0 + (s_t1 + s_c1) / n1) AS se,
    n0 + n1 - 2 AS v,
    sqrt((s_c0 + s_t0) / 2) AS sd0
  FROM moments WHERE n0 > 0 AND n1 > 0
),
stat AS (
  SELECT *, CASE WHEN se > 0 THEN estimate / se ELSE 0.0 END AS statistic,
    CASE WHEN estimate IS NULL THEN NULL WHEN sd0 > 0 THEN estimate / sd0 ELSE 0.0 END AS effect_size
  FROM base
),
need_t AS (SELECT v, alpha FROM stat),
{_QUANTILE_CTES},
joined AS (
  SELECT s.*, t.tq, z.z, CASE WHEN s.v >= 1 THEN {_tp('s.statistic', 's.v')} END AS p_value
  FROM stat s LEFT JOIN tq t ON s.v = t.v AND s.alpha = t.alpha LEFT JOIN zq z ON s.alpha = z.alpha
)
SELECT experiment_id, estimate, se, p_value, estimate - tq * se AS ci_lower, estimate + tq * se AS ci_upper,
  effect_size, {_phi('sqrt(least(n0, n1)) * abs(effect_size) - z')} AS power,
  coalesce(p_value < alpha, false) AS significant
FROM joined
"""

FLAGSHIP_EVENT_TYPE_DID_SQL = f"""
WITH ev AS (
  SELECT e.event_type, CAST(e.ts AS DATE) AS date,
    CASE WHEN c.c_nationkey % 2 = 0 THEN 'control' ELSE 'test' END AS arm,
    CAST(e.value AS DECIMAL(18, 2)) AS value
  FROM events e JOIN customer c ON e.user_id = c.c_custkey
  WHERE e.ts >= TIMESTAMP '2024-01-01' AND e.ts < TIMESTAMP '2024-01-31'
),
panel AS (
  SELECT event_type, date,
    CAST(sum(value) FILTER (WHERE arm = 'control') AS DOUBLE) AS control,
    CAST(sum(value) FILTER (WHERE arm = 'test') AS DOUBLE) AS test
  FROM ev GROUP BY 1, 2
),
flagged AS (
  SELECT *, date BETWEEN DATE '2024-01-01' AND DATE '2024-01-14' AS in_pre,
    date BETWEEN DATE '2024-01-16' AND DATE '2024-01-30' AS in_exp
  FROM panel WHERE control IS NOT NULL AND test IS NOT NULL
),
m AS (
  SELECT event_type,
    count(*) FILTER (WHERE in_pre) AS n0, count(*) FILTER (WHERE in_exp) AS n1,
    avg(control) FILTER (WHERE in_pre) AS m_c0, avg(test) FILTER (WHERE in_pre) AS m_t0,
    avg(control) FILTER (WHERE in_exp) AS m_c1, avg(test) FILTER (WHERE in_exp) AS m_t1,
    var_samp(control) FILTER (WHERE in_pre) AS s_c0, var_samp(test) FILTER (WHERE in_pre) AS s_t0,
    var_samp(control) FILTER (WHERE in_exp) AS s_c1, var_samp(test) FILTER (WHERE in_exp) AS s_t1
  FROM flagged GROUP BY 1
),
d AS (
  SELECT event_type, (m_t1 - m_c1) - (m_t0 - m_c0) AS estimate,
    sqrt((s_t0 + s_c0) / n0 + (s_t1 + s_c1) / n1) AS se, n0 + n1 - 2 AS v
  FROM m WHERE n0 > 0 AND n1 > 0
),
s AS (SELECT *, CASE WHEN se > 0 THEN estimate / se ELSE 0.0 END AS statistic FROM d)
SELECT event_type, estimate, se, CAST(v AS BIGINT) AS v, {_tp('statistic', 'v')} AS p_value FROM s
"""

# Upload lines: CSV cells, resolved columns, parsed values and the quarantine.
UPLOAD_CTES = r"""
cells AS (
  SELECT file_name, line_no, line,
    CASE WHEN line = '' THEN []::VARCHAR[] ELSE list_transform(
      regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                     THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) END AS cells
  FROM report_lines
),
headers AS (
  SELECT file_name, cells AS header,
    list_max(list_transform(generate_series(0, len(cells) - 1), lambda i:
      CASE WHEN lower(cells[i + 1]) IN ('control', 'control group') THEN i END)) AS control_pos,
    list_max(list_transform(generate_series(0, len(cells) - 1), lambda i:
      CASE WHEN lower(cells[i + 1]) IN ('test', 'test group') THEN i END)) AS test_pos
  FROM cells WHERE line_no = 1
),
resolved AS (
  SELECT file_name, 0 AS date_pos, CAST(control_pos AS INTEGER) AS control_pos, CAST(test_pos AS INTEGER) AS test_pos,
    CASE WHEN control_pos IS NOT NULL AND test_pos IS NOT NULL THEN 'ok' ELSE 'missing column' END AS status
  FROM headers
),
data AS (
  SELECT c.file_name, c.line_no, c.line,
    CASE WHEN c.line = '' THEN NULL ELSE c.cells[1] END AS date_cell,
    CASE WHEN c.line = '' THEN NULL ELSE c.cells[r.control_pos + 1] END AS control_cell,
    CASE WHEN c.line = '' THEN NULL ELSE c.cells[r.test_pos + 1] END AS test_cell
  FROM cells c JOIN resolved r USING (file_name)
  WHERE c.line_no >= 2 AND r.status = 'ok'
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(control_cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         AND isfinite(TRY_CAST(control_cell AS DOUBLE)) THEN TRY_CAST(control_cell AS DOUBLE) END AS control,
    CASE WHEN regexp_full_match(test_cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         AND isfinite(TRY_CAST(test_cell AS DOUBLE)) THEN TRY_CAST(test_cell AS DOUBLE) END AS test,
    CASE WHEN len(string_split(date_cell, '/')) = 3 THEN
      CASE WHEN regexp_full_match(date_cell, '\d+/\d+/\d+') THEN
        TRY_CAST(printf('%04d-%02d-%02d',
          CASE WHEN TRY_CAST(split_part(date_cell, '/', 3) AS BIGINT) < 50 THEN TRY_CAST(split_part(date_cell, '/', 3) AS BIGINT) + 2000
               WHEN TRY_CAST(split_part(date_cell, '/', 3) AS BIGINT) < 100 THEN TRY_CAST(split_part(date_cell, '/', 3) AS BIGINT) + 1900
               ELSE TRY_CAST(split_part(date_cell, '/', 3) AS BIGINT) END,
          TRY_CAST(split_part(date_cell, '/', 1) AS BIGINT), TRY_CAST(split_part(date_cell, '/', 2) AS BIGINT)) AS TIMESTAMP)
      END
    END AS slash_date
  FROM data
)
"""

RESOLVE_COLUMNS_SQL = f"WITH {UPLOAD_CTES} SELECT file_name, date_pos, control_pos, test_pos, status FROM resolved"

COERCE_METRICS_SQL = f"WITH {UPLOAD_CTES} SELECT file_name, line_no, control, test FROM parsed"

NORMALIZE_DATES_SQL = f"WITH {UPLOAD_CTES} SELECT file_name, line_no, date_cell AS raw, slash_date AS parsed FROM parsed"
