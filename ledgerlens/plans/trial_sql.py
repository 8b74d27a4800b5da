"""Reference SQL (DuckDB dialect) stating what the experiment reports return.

DuckDB has no t or normal distribution functions, so two-sided p-values are
integrated here by Simpson's rule: for Student's t with d degrees of freedom,
p = 1 − (2 / B(d/2, 1/2)) ∫₀^s (1 − v²)^(d/2 − 1) dv with s = |t| / √(d + t²)
(the incomplete beta after substituting u = v²), and for the normal
p = 1 − 2 ∫₀^|z| φ(x) dx."""

_N = 2000

TEST_ROWS = "SELECT * FROM trial_events WHERE ab_test = 'onboarding_v2' AND ab_group IN ('control', 'test')"
ANY_GROUP_ROWS = "SELECT * FROM trial_events WHERE ab_test = 'onboarding_v2' AND ab_group IS NOT NULL"
_W = f"(CASE WHEN i = 0 OR i = {_N} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)"


def t_p_value(t: str, df: str) -> str:
    """SQL expression: two-sided p of Student's t with `df` degrees of freedom."""
    s = f"(abs({t}) / sqrt({df} + {t} * {t}))"
    return (f"(CASE WHEN {t} IS NULL OR {df} IS NULL THEN NULL ELSE 1 - 2 / exp(lgamma({df} / 2.0) + lgamma(0.5) "
            f"- lgamma({df} / 2.0 + 0.5)) * (SELECT sum({_W} * pow(1 - pow(i * {s} / {_N}, 2), {df} / 2.0 - 1)) "
            f"* {s} / {_N} / 3 FROM range(0, {_N + 1}) AS r(i)) END)")


def z_p_value(z: str) -> str:
    """SQL expression: two-sided p of a standard normal statistic."""
    a = f"abs({z})"
    return (f"(CASE WHEN {z} IS NULL THEN NULL ELSE 1 - 2 * (SELECT sum({_W} * exp(-pow(i * {a} / {_N}, 2) / 2)) "
            f"* {a} / {_N} / 3 / sqrt(2 * pi()) FROM range(0, {_N + 1}) AS r(i)) END)")


def _moments(units: str, value: str, by: str = "") -> str:
    """CTE body: per `by` the count, mean, variance and sum of each arm, with Student's t and df."""
    keys = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return f"""
m AS (SELECT {keys}ab_group, count({value}) AS n, avg({value}) AS mean, var_samp({value}) AS var,
             sum({value}) AS s FROM ({units}) u WHERE {value} IS NOT NULL AND ab_group IN ('control', 'test')
      GROUP BY {keys}ab_group),
w AS (SELECT {keys}coalesce(max(CASE WHEN ab_group = 'control' THEN n END), 0) AS cn,
             max(CASE WHEN ab_group = 'control' THEN mean END) AS cm,
             max(CASE WHEN ab_group = 'control' THEN var END) AS cv,
             max(CASE WHEN ab_group = 'control' THEN s END) AS cs,
             coalesce(max(CASE WHEN ab_group = 'test' THEN n END), 0) AS tn,
             max(CASE WHEN ab_group = 'test' THEN mean END) AS tm,
             max(CASE WHEN ab_group = 'test' THEN var END) AS tv,
             max(CASE WHEN ab_group = 'test' THEN s END) AS ts
      FROM m {group}),
se AS (SELECT *, sqrt(((cn - 1) * cv + (tn - 1) * tv) / (cn + tn - 2) * (1.0 / cn + 1.0 / tn)) AS se FROM w),
tt AS (SELECT *, CASE WHEN cn >= 2 AND tn >= 2 AND se > 0 THEN (tm - cm) / se END AS t_stat,
              CASE WHEN cn >= 2 AND tn >= 2 AND se > 0 THEN (cn + tn - 2)::DOUBLE END AS df FROM se)
"""


_STEPS = """
steps AS (SELECT * FROM (VALUES (1, 'install / open_web'), (2, 'registration'), (3, 'main_page'),
                                (4, 'onboarding_complete'), (5, 'first_deposit'), (6, 'asset_purchase'),
                                (7, 'second_deposit')) AS t(step_no, step)),
tagged AS (SELECT *, CASE WHEN event_name IN ('install', 'open_web') THEN 1 WHEN event_name = 'registration' THEN 2
                          WHEN event_name = 'main_page' THEN 3 WHEN event_name = 'onboarding_complete' THEN 4
                          WHEN event_name = 'first_deposit' THEN 5 WHEN event_name = 'asset_purchase' THEN 6
                          WHEN event_name = 'second_deposit' THEN 7 END AS sn FROM ROWS_PLACEHOLDER)
"""

FUNNEL = f"""
WITH {_STEPS.replace('ROWS_PLACEHOLDER', 'trial_events')},
c AS (SELECT sn, count(DISTINCT user_id) AS users FROM tagged WHERE sn IS NOT NULL AND user_id IS NOT NULL GROUP BY sn),
j AS (SELECT s.step_no, s.step, c.users FROM steps s LEFT JOIN c ON c.sn = s.step_no)
SELECT step_no, step, users,
       round(CAST(100 * users AS DECIMAL(38,10)) / NULLIF(max(CASE WHEN step_no = 1 THEN users END) OVER (), 0), 2)
         AS pct_of_first,
       round(CAST(100 * users AS DECIMAL(38,10)) / NULLIF(lag(users) OVER (ORDER BY step_no), 0), 2) AS pct_of_previous
FROM j
"""

FUNNEL_BY_ARM = f"""
WITH {_STEPS.replace('ROWS_PLACEHOLDER', '(' + TEST_ROWS + ')')},
g AS (SELECT * FROM (VALUES ('control'), ('test')) AS t(ab_group)),
c AS (SELECT ab_group, sn, count(DISTINCT user_id) AS users FROM tagged
      WHERE sn IS NOT NULL AND user_id IS NOT NULL GROUP BY ab_group, sn),
j AS (SELECT g.ab_group, s.step_no, s.step, c.users FROM g CROSS JOIN steps s
      LEFT JOIN c ON c.ab_group = g.ab_group AND c.sn = s.step_no)
SELECT ab_group, step_no, step, users,
       round(CAST(100 * users AS DECIMAL(38,10))
             / NULLIF(max(CASE WHEN step_no = 1 THEN users END) OVER (PARTITION BY ab_group), 0), 1) AS pct_of_first,
       round(CAST(100 * users AS DECIMAL(38,10))
             / NULLIF(lag(users) OVER (PARTITION BY ab_group ORDER BY step_no), 0), 1) AS pct_of_previous
FROM j
"""

ACQUISITION_TREND = """
WITH f AS (SELECT user_id, min(first_dt) AS first_dt FROM trial_events GROUP BY user_id),
d AS (SELECT first_dt, count(*) AS new_users FROM f GROUP BY first_dt)
SELECT first_dt, new_users, avg(new_users) OVER (ORDER BY first_dt ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
  AS trailing_mean
FROM d
"""

ARPU = """
SELECT count(DISTINCT user_id) AS users, count(DISTINCT CASE WHEN amount IS NOT NULL THEN user_id END) AS payers,
       coalesce(sum(amount), 0) AS total_amount, coalesce(sum(amount), 0) / count(DISTINCT user_id) AS arpu,
       coalesce(sum(amount), 0) / NULLIF(count(DISTINCT CASE WHEN amount IS NOT NULL THEN user_id END), 0) AS arppu
FROM trial_events
"""

PAYLOAD_PRESENCE = """
SELECT event_name, count(*) AS rows, count(amount) AS amount_rows, count(asset) AS asset_rows,
       count(risk_level) AS risk_rows
FROM trial_events GROUP BY event_name
"""

SECOND_DEPOSIT_BY_RISK = """
WITH u AS (SELECT user_id,
                  min(CASE WHEN event_name = 'asset_purchase' AND risk_level IS NOT NULL
                           THEN {'ts': event_ts, 'r': risk_level} END).r AS risk_level,
                  max(CASE WHEN event_name = 'second_deposit' THEN 1 ELSE 0 END) AS outcome
           FROM trial_events GROUP BY user_id)
SELECT risk_level, count(*) AS users, sum(outcome) AS second_depositors,
       100.0 * sum(outcome) / count(*) AS share_pct
FROM u WHERE risk_level IS NOT NULL GROUP BY risk_level
"""

DEPOSIT_HISTOGRAM = """
WITH v AS (SELECT amount::DOUBLE AS v FROM trial_events
           WHERE event_name IN ('first_deposit', 'second_deposit') AND amount IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30 AS w FROM v),
b AS (SELECT CASE WHEN r.w > 0 THEN least(CAST(floor((v.v - r.lo) / r.w) AS INTEGER), 29) ELSE 0 END AS bin
      FROM v, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
s AS (SELECT CAST(i AS INTEGER) AS bin FROM range(0, 30) t(i))
SELECT s.bin, r.lo + s.bin * r.w AS lower, r.lo + (s.bin + 1) * r.w AS upper, coalesce(c.n, 0) AS rows
FROM s CROSS JOIN r LEFT JOIN c USING (bin)
"""

ARM_CONTAMINATION = f"""
SELECT user_id, count(DISTINCT ab_group) AS groups, count(*) AS test_rows
FROM ({ANY_GROUP_ROWS}) GROUP BY user_id HAVING count(DISTINCT ab_group) > 1
"""

ARM_BALANCE = f"""
WITH e AS (SELECT ab_group, count(DISTINCT user_id) AS n FROM ({TEST_ROWS})
           WHERE event_name IN ('install', 'open_web') GROUP BY ab_group),
o AS (SELECT coalesce(max(CASE WHEN ab_group = 'control' THEN n END), 0) AS control_users,
             coalesce(max(CASE WHEN ab_group = 'test' THEN n END), 0) AS test_users FROM e)
SELECT control_users, test_users, abs(test_users - control_users) AS gap,
       100.0 * abs(test_users - control_users) / NULLIF(control_users, 0) AS gap_pct
FROM o
"""

ARM_ENROLLMENT = f"""
WITH f AS (SELECT ab_group, user_id, min(first_dt) AS first_dt FROM ({TEST_ROWS}) GROUP BY 1, 2),
d AS (SELECT first_dt, ab_group, count(*) AS new_users FROM f GROUP BY 1, 2)
SELECT first_dt, ab_group, new_users,
       sum(new_users) OVER (PARTITION BY ab_group ORDER BY first_dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         ::BIGINT AS cum_users
FROM d
"""

COMPARE_ARPU = f"""
WITH {_moments(f"SELECT ab_group, user_id, coalesce(sum(amount), 0) AS total FROM ({TEST_ROWS}) GROUP BY 1, 2",
               "total")}
SELECT cn AS control_users, tn AS test_users, coalesce(cs, 0) AS control_total, coalesce(ts, 0) AS test_total,
       cm AS control_arpu, tm AS test_arpu, tm - cm AS abs_diff,
       CASE WHEN cm <> 0 THEN 100.0 * (tm - cm) / cm END AS rel_diff_pct, t_stat, df,
       {t_p_value('t_stat', 'df')} AS p_value
FROM tt
"""


def _conversion_units(base: str, goal: str) -> str:
    return (f"SELECT ab_group, user_id, max(CASE WHEN event_name = '{goal}' THEN 1 ELSE 0 END) AS goal "
            f"FROM ({TEST_ROWS}) GROUP BY 1, 2 HAVING max(CASE WHEN event_name = '{base}' THEN 1 ELSE 0 END) = 1")


_CONV_COLUMNS = """
cn AS control_base, coalesce(cs, 0)::BIGINT AS control_converted,
CASE WHEN cn > 0 THEN 100.0 * coalesce(cs, 0) / cn END AS control_rate_pct,
tn AS test_base, coalesce(ts, 0)::BIGINT AS test_converted,
CASE WHEN tn > 0 THEN 100.0 * coalesce(ts, 0) / tn END AS test_rate_pct,
(100.0 * coalesce(ts, 0) / NULLIF(tn, 0)) - (100.0 * coalesce(cs, 0) / NULLIF(cn, 0)) AS lift_pts,
CASE WHEN coalesce(cs, 0) <> 0 THEN 100.0 * ((100.0 * coalesce(ts, 0) / NULLIF(tn, 0))
     - (100.0 * cs / cn)) / (100.0 * cs / cn) END AS lift_pct
"""

COMPARE_CONVERSION = f"""
WITH {_moments(_conversion_units('registration', 'first_deposit'), 'goal')}
SELECT {_CONV_COLUMNS}, t_stat, df, {t_p_value('t_stat', 'df')} AS p_value FROM tt
"""

COMPARE_REPEAT_CONVERSION = f"""
WITH {_moments(_conversion_units('first_deposit', 'second_deposit'), 'goal')},
z AS (SELECT *, (coalesce(cs, 0) + coalesce(ts, 0)) / NULLIF(cn + tn, 0) AS pooled FROM tt),
zz AS (SELECT *, CASE WHEN cn > 0 AND tn > 0 AND pooled > 0 AND pooled < 1 THEN
                 (coalesce(ts, 0) / tn - coalesce(cs, 0) / cn) / sqrt(pooled * (1 - pooled) * (1.0 / cn + 1.0 / tn))
                 END AS z_stat FROM z)
SELECT {_CONV_COLUMNS}, z_stat, {z_p_value('z_stat')} AS p_value FROM zz
"""

_PAYERS = (f"SELECT ab_group, user_id, coalesce(sum(amount), 0) AS total FROM ({TEST_ROWS}) "
           f"WHERE event_name IN ('first_deposit', 'second_deposit') GROUP BY 1, 2")

COMPARE_ARPPU = f"""
WITH {_moments(_PAYERS, 'total')}
SELECT cn AS control_payers, tn AS test_payers, cm AS control_arppu, tm AS test_arppu, tm - cm AS abs_diff,
       CASE WHEN cm <> 0 THEN 100.0 * (tm - cm) / cm END AS rel_diff_pct, t_stat, df,
       {t_p_value('t_stat', 'df')} AS p_value
FROM tt
"""

COMPARE_DEPOSIT_SIZE = f"""
WITH {_moments(f"SELECT * FROM ({TEST_ROWS}) WHERE event_name IN ('first_deposit', 'second_deposit')", 'amount')}
SELECT cn AS control_deposits, tn AS test_deposits, cm AS control_mean, tm AS test_mean, tm - cm AS abs_diff,
       CASE WHEN cm <> 0 THEN 100.0 * (tm - cm) / cm END AS rel_diff_pct, t_stat, df,
       {t_p_value('t_stat', 'df')} AS p_value
FROM tt
"""

_STRAT_UNITS = f"""
SELECT r.user_id, r.risk_level, g.ab_group, r.user_id IN (
         SELECT user_id FROM ({ANY_GROUP_ROWS}) WHERE event_name = 'second_deposit') :: INT AS outcome
FROM (SELECT user_id, risk_level, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, risk_level) AS place
      FROM ({ANY_GROUP_ROWS}) WHERE event_name = 'asset_purchase' AND risk_level IS NOT NULL) r
JOIN (SELECT user_id, ab_group, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, ab_group) AS place
      FROM ({ANY_GROUP_ROWS}) WHERE event_name = 'asset_purchase') g USING (user_id)
WHERE r.place = 1 AND g.place = 1
"""

STRATIFIED_CONVERSION = f"""
WITH {_moments(_STRAT_UNITS, 'outcome', by='risk_level')},
lv AS (SELECT * FROM (VALUES ('low'), ('medium'), ('high')) AS t(risk_level)),
j AS (SELECT lv.risk_level, coalesce(tt.cn, 0) AS control_users, tt.cm AS control_rate,
             coalesce(tt.tn, 0) AS test_users, tt.tm AS test_rate, tt.t_stat, tt.df
      FROM lv LEFT JOIN tt USING (risk_level)),
p AS (SELECT *, {t_p_value('t_stat', 'df')} AS p_value FROM j)
SELECT *, p_value < 0.05 / 3 AS significant FROM p
"""

_DAILY = f"""
rows AS ({TEST_ROWS}),
dates AS (SELECT DISTINCT CAST(event_ts AS DATE) AS date FROM rows),
g AS (SELECT * FROM (VALUES ('control'), ('test')) AS t(ab_group))
"""

CUMULATIVE_ARPU = f"""
WITH {_DAILY},
x AS (SELECT d.date, g.ab_group,
             (SELECT coalesce(sum(CAST(amount AS DECIMAL(38,6))), 0) FROM rows r
              WHERE r.ab_group = g.ab_group AND CAST(r.event_ts AS DATE) <= d.date) AS total,
             (SELECT count(DISTINCT user_id) FROM rows r
              WHERE r.ab_group = g.ab_group AND CAST(r.event_ts AS DATE) <= d.date) AS users
      FROM dates d CROSS JOIN g)
SELECT date, ab_group, total::DOUBLE AS total_amount, users, total::DOUBLE / users AS arpu FROM x WHERE users > 0
"""

CUMULATIVE_P_VALUE = f"""
WITH {_DAILY},
u AS (SELECT d.date, r.ab_group, r.user_id, coalesce(sum(r.amount), 0) AS total
      FROM dates d JOIN rows r ON CAST(r.event_ts AS DATE) <= d.date GROUP BY 1, 2, 3),
m AS (SELECT date, ab_group, count(*) AS n, avg(total) AS mean, var_samp(total) AS var FROM u GROUP BY 1, 2),
w AS (SELECT d.date, coalesce(max(CASE WHEN ab_group = 'control' THEN n END), 0) AS cn,
             max(CASE WHEN ab_group = 'control' THEN mean END) AS cm,
             max(CASE WHEN ab_group = 'control' THEN var END) AS cv,
             coalesce(max(CASE WHEN ab_group = 'test' THEN n END), 0) AS tn,
             max(CASE WHEN ab_group = 'test' THEN mean END) AS tm,
             max(CASE WHEN ab_group = 'test' THEN var END) AS tv
      FROM dates d LEFT JOIN m USING (date) GROUP BY d.date),
a AS (SELECT *, cv / cn AS a_c, tv / tn AS a_t FROM w),
t AS (SELECT date, cn, tn,
             CASE WHEN cn >= 2 AND tn >= 2 AND a_c + a_t > 0 THEN (tm - cm) / sqrt(a_c + a_t) END AS t_stat,
             CASE WHEN cn >= 2 AND tn >= 2 AND a_c + a_t > 0
                  THEN (a_c + a_t) * (a_c + a_t) / (a_c * a_c / (cn - 1) + a_t * a_t / (tn - 1)) END AS df
      FROM a)
SELECT date, cn AS control_users, tn AS test_users, t_stat, df, {t_p_value('t_stat', 'df')} AS p_value FROM t
"""
