"""Reference SQL (DuckDB dialect) stating what the app unit-economics reports return."""

_PROFILES = """
first AS (SELECT user_id, min({'ts': session_start, 'ch': channel}) AS f FROM app_visits GROUP BY user_id),
prof AS (SELECT user_id, CAST(f.ts AS DATE) AS first_dt, f.ch AS first_channel FROM first),
spend AS (SELECT dt, channel, sum(costs) AS s FROM app_costs GROUP BY dt, channel),
sizes AS (SELECT first_dt, first_channel, count(*) AS n FROM prof GROUP BY 1, 2),
unit AS (SELECT z.first_dt, z.first_channel, s.s / z.n AS cac FROM sizes z
         JOIN spend s ON s.dt = z.first_dt AND s.channel = z.first_channel),
profiles AS (SELECT p.user_id, p.first_dt, p.first_channel, u.cac FROM prof p
             LEFT JOIN unit u USING (first_dt, first_channel))
"""

_WEEK = "CAST(date_trunc('week', {c}) AS DATE)"
_MONTH = "CAST(date_trunc('month', {c}) AS DATE)"

USER_PROFILES = f"WITH {_PROFILES} SELECT user_id, first_dt, first_channel, cac FROM profiles"

VISIT_LIFETIMES = f"""
WITH {_PROFILES}
SELECT v.user_id, v.session_start, v.channel, p.first_dt, p.first_channel,
       CAST(CAST(v.session_start AS DATE) - p.first_dt AS INTEGER) AS age_days
FROM app_visits v JOIN prof p USING (user_id)
"""

ACTIVE_USERS = f"""
WITH d AS (SELECT DISTINCT user_id, CAST(session_start AS DATE) AS day FROM app_visits)
SELECT 'day' AS grain, day AS period_start, count(DISTINCT user_id) AS active_users FROM d GROUP BY day
UNION ALL SELECT 'week', {_WEEK.format(c='day')}, count(DISTINCT user_id) FROM d GROUP BY 2
UNION ALL SELECT 'month', {_MONTH.format(c='day')}, count(DISTINCT user_id) FROM d GROUP BY 2
"""

STICKINESS = f"""
WITH d AS (SELECT DISTINCT user_id, CAST(session_start AS DATE) AS day FROM app_visits),
dau AS (SELECT {_MONTH.format(c='day')} AS month, day, count(*) AS n FROM d GROUP BY 1, 2),
m AS (SELECT month, avg(n) AS mean_dau FROM dau GROUP BY month),
mau AS (SELECT {_MONTH.format(c='day')} AS month, count(DISTINCT user_id) AS mau FROM d GROUP BY 1)
SELECT month, mean_dau, mau, 100.0 * mean_dau / mau AS stickiness FROM m JOIN mau USING (month)
"""

NEW_USERS = f"WITH {_PROFILES} SELECT first_dt, first_channel, count(*) AS new_users FROM prof GROUP BY 1, 2"

COHORT_CAC = f"""
WITH {_PROFILES}
SELECT {_MONTH.format(c='first_dt')} AS cohort_month, count(*) AS users, avg(cac) AS mean_cac
FROM profiles WHERE {_MONTH.format(c='first_dt')} < DATE '2024-11-01' GROUP BY 1
"""


def _ltv(keys_sql: str, key_names: str) -> str:
    return f"""
WITH {_PROFILES},
pk AS (SELECT *, {keys_sql} FROM profiles),
sz AS (SELECT {key_names}, count(*) AS users, avg(cac) AS mean_cac FROM pk GROUP BY {key_names}),
rev AS (SELECT {', '.join('pk.' + k.strip() for k in key_names.split(','))}, sum(o.revenue) AS revenue
        FROM app_orders o JOIN pk USING (user_id)
        WHERE CAST(o.event_dt AS DATE) - pk.first_dt < 28 GROUP BY {key_names})
SELECT {key_names}, users, revenue, revenue / users AS ltv, mean_cac,
       CASE WHEN mean_cac <> 0 THEN 100.0 * (revenue / users - mean_cac) / mean_cac END AS roi_pct
FROM rev JOIN sz USING ({key_names})
WHERE {key_names.split(',')[0]} < DATE '2024-11-01'
"""


MONTHLY_LTV_ROI = _ltv(f"{_MONTH.format(c='first_dt')} AS cohort_month", "cohort_month")
WEEKLY_CHANNEL_LTV_ROI = _ltv(f"{_WEEK.format(c='first_dt')} AS cohort_week", "cohort_week, first_channel")

MONTHLY_UNIT_ECONOMICS = f"""
WITH first AS (SELECT user_id, min({{'ts': session_start, 'ch': channel}}) AS f FROM app_visits
               WHERE user_id IS NOT NULL GROUP BY user_id),
p AS (SELECT user_id, CAST(f.ts AS DATE) AS first_dt, f.ch AS first_channel,
             {_MONTH.format(c='CAST(f.ts AS DATE)')} AS cohort_month FROM first),
pk AS (SELECT * FROM p WHERE cohort_month < DATE '2024-11-01'),
sz AS (SELECT cohort_month, first_channel, count(*) AS users FROM pk GROUP BY 1, 2),
sp AS (SELECT {_MONTH.format(c='dt')} AS cohort_month, channel AS first_channel, sum(costs) AS spend
       FROM app_costs GROUP BY 1, 2 HAVING {_MONTH.format(c='dt')} < DATE '2024-11-01'),
rev AS (SELECT pk.cohort_month, pk.first_channel, sum(o.revenue) AS revenue
        FROM app_orders o JOIN pk USING (user_id)
        WHERE CAST(o.event_dt AS DATE) - pk.first_dt < 28 GROUP BY 1, 2),
k AS (SELECT coalesce(sz.cohort_month, sp.cohort_month) AS cohort_month,
             coalesce(sz.first_channel, sp.first_channel) AS first_channel,
             coalesce(sz.users, 0) AS users, coalesce(sp.spend, 0.0) AS spend
      FROM sz FULL JOIN sp ON sz.cohort_month = sp.cohort_month AND sz.first_channel = sp.first_channel),
m AS (SELECT k.cohort_month, k.first_channel, users, spend,
             CASE WHEN users > 0 THEN spend / users END AS cac, coalesce(rev.revenue, 0.0) AS revenue,
             CASE WHEN users > 0 THEN coalesce(rev.revenue, 0.0) / users END AS ltv
      FROM k LEFT JOIN rev ON k.cohort_month = rev.cohort_month AND k.first_channel = rev.first_channel)
SELECT cohort_month, first_channel, users, spend, cac, revenue, ltv,
       CASE WHEN cac <> 0 THEN 100.0 * (ltv - cac) / cac END AS roi_pct
FROM m
"""

BRACKET_RETENTION = f"""
WITH {_PROFILES},
pk AS (SELECT *, {_WEEK.format(c='first_dt')} AS cohort_week FROM prof),
ret AS (SELECT DISTINCT v.user_id FROM app_visits v JOIN pk USING (user_id)
        WHERE CAST(v.session_start AS DATE) - pk.first_dt BETWEEN 13 AND 27)
SELECT cohort_week, first_channel, count(*) AS cohort_users, count(ret.user_id) AS returners,
       CASE WHEN count(ret.user_id) > 0 THEN 100.0 * count(ret.user_id) / count(*) END AS retention_pct
FROM pk LEFT JOIN ret USING (user_id) WHERE cohort_week < DATE '2024-11-01' GROUP BY 1, 2
"""

COHORT_CONVERSION = f"""
WITH {_PROFILES},
pk AS (SELECT *, {_WEEK.format(c='first_dt')} AS cohort_week FROM prof),
b AS (SELECT DISTINCT o.user_id FROM app_orders o JOIN pk USING (user_id)
      WHERE CAST(o.event_dt AS DATE) - pk.first_dt < 28)
SELECT cohort_week, first_channel, count(*) AS cohort_users, count(b.user_id) AS buyers,
       CASE WHEN count(b.user_id) > 0 THEN 100.0 * count(b.user_id) / count(*) END AS conversion_pct
FROM pk LEFT JOIN b USING (user_id) WHERE cohort_week < DATE '2024-11-01' GROUP BY 1, 2
"""

SPEND_TREND = f"""
WITH d AS (SELECT dt, channel, sum(costs) AS s FROM app_costs GROUP BY dt, channel)
SELECT {_WEEK.format(c='dt')} AS week, channel, count(*) AS days, sum(s) AS total_spend, avg(s) AS mean_daily_spend
FROM d GROUP BY 1, 2
"""

PAYBACK_CURVE = f"""
WITH {_PROFILES},
pk AS (SELECT *, {_WEEK.format(c='first_dt')} AS cohort_week FROM profiles),
sz AS (SELECT first_channel, cohort_week, count(*) AS users, avg(cac) AS mean_cac FROM pk GROUP BY 1, 2),
wk AS (SELECT pk.first_channel, pk.cohort_week,
              CAST(({_WEEK.format(c='CAST(o.event_dt AS DATE)')} - pk.cohort_week) / 7 AS INTEGER) AS week_age,
              sum(o.revenue) AS revenue
       FROM app_orders o JOIN pk USING (user_id) GROUP BY 1, 2, 3),
cu AS (SELECT *, sum(revenue) OVER (PARTITION BY first_channel, cohort_week ORDER BY week_age
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_revenue FROM wk)
SELECT first_channel, cohort_week, week_age, revenue, cum_revenue, users, cum_revenue / users AS ltv, mean_cac,
       CASE WHEN mean_cac <> 0 THEN (cum_revenue / users - mean_cac) / mean_cac END AS roi
FROM cu JOIN sz USING (first_channel, cohort_week)
"""

ROI_MATRIX = f"""
WITH c AS ({PAYBACK_CURVE})
SELECT strftime(cohort_week, '%Y-%m-%d') AS cohort_week,
       {', '.join(f'max(CASE WHEN week_age = {a} THEN roi END) AS roi_{a}' for a in range(8))}
FROM c WHERE first_channel = 'search_ads' AND week_age BETWEEN 0 AND 7 GROUP BY c.cohort_week
"""

PAYBACK_PERIOD = f"""
WITH c AS ({PAYBACK_CURVE})
SELECT first_channel, cohort_week, CAST(min(CASE WHEN roi >= 0 THEN week_age END) AS INTEGER) AS payback_week
FROM c GROUP BY 1, 2
"""

MONTHLY_RETENTION = f"""
WITH {_PROFILES},
pk AS (SELECT *, {_MONTH.format(c='first_dt')} AS cohort_month FROM prof),
sz AS (SELECT cohort_month, count(*) AS cohort_users FROM pk GROUP BY 1),
a AS (SELECT pk.cohort_month,
             CAST((year(v.session_start) - year(pk.cohort_month)) * 12 + month(v.session_start)
                  - month(pk.cohort_month) AS INTEGER) AS month_age,
             count(DISTINCT v.user_id) AS active_users
      FROM app_visits v JOIN pk USING (user_id) GROUP BY 1, 2)
SELECT cohort_month, month_age, cohort_users, active_users, active_users / cohort_users AS retention
FROM a JOIN sz USING (cohort_month)
"""

MONETIZATION_BY_MONTH = f"""
WITH v AS (SELECT {_MONTH.format(c='session_start')} AS month, count(DISTINCT user_id) AS active_users
           FROM app_visits GROUP BY 1),
o AS (SELECT {_MONTH.format(c='event_dt')} AS month, sum(revenue) AS revenue, count(*) AS orders,
             count(DISTINCT user_id) AS paying_users FROM app_orders GROUP BY 1),
m AS (SELECT coalesce(v.month, o.month) AS month, coalesce(o.revenue, 0) AS revenue, coalesce(o.orders, 0) AS orders,
             coalesce(v.active_users, 0) AS active_users, coalesce(o.paying_users, 0) AS paying_users
      FROM v FULL JOIN o ON v.month = o.month)
SELECT month, revenue, orders, active_users, paying_users, revenue / NULLIF(active_users, 0) AS arpu,
       revenue / NULLIF(paying_users, 0) AS arppu, revenue / NULLIF(orders, 0) AS aov,
       paying_users / NULLIF(active_users, 0) AS conversion
FROM m
"""

SEGMENT_BREAKDOWN = """
WITH f AS (SELECT user_id, min({'ts': session_start, 'c': channel, 'r': region, 'd': device}) AS f
           FROM app_visits GROUP BY user_id),
s AS (SELECT user_id, sum(revenue) AS revenue FROM app_orders GROUP BY user_id),
u AS (SELECT f.user_id, f.f.c AS channel, f.f.r AS region, f.f.d AS device, s.revenue
      FROM f LEFT JOIN s USING (user_id)),
n AS (SELECT count(*) AS n FROM u)
SELECT 'channel' AS dimension, channel AS value, count(*) AS users, count(*) / any_value(n.n) AS share,
       coalesce(sum(revenue), 0) AS revenue FROM u, n GROUP BY channel
UNION ALL SELECT 'region', region, count(*), count(*) / any_value(n.n), coalesce(sum(revenue), 0)
FROM u, n GROUP BY region
UNION ALL SELECT 'device', device, count(*), count(*) / any_value(n.n), coalesce(sum(revenue), 0)
FROM u, n GROUP BY device
"""

CHANNEL_PAYERS = f"""
WITH {_PROFILES},
s AS (SELECT user_id, count(*) AS orders, sum(revenue) AS revenue FROM app_orders GROUP BY user_id),
u AS (SELECT p.first_channel, s.orders, s.revenue FROM prof p LEFT JOIN s USING (user_id)),
g AS (SELECT first_channel, count(*) AS users, count(orders) AS payers, sum(orders) AS o, sum(revenue) AS r
      FROM u GROUP BY first_channel
      UNION ALL SELECT 'all', count(*), count(orders), sum(orders), sum(revenue) FROM u)
SELECT first_channel, users, payers, payers / NULLIF(users, 0) AS payer_share, o / NULLIF(payers, 0) AS orders_per_payer,
       r / NULLIF(payers, 0) AS revenue_per_payer
FROM g
"""

SOURCE_CHECKS = """
SELECT 'visits_repeat_rows' AS "check", (SELECT count(*) FROM app_visits)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_visits)) AS value
UNION ALL SELECT 'orders_repeat_rows', (SELECT count(*) FROM app_orders)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_orders))
UNION ALL SELECT 'costs_repeat_rows', (SELECT count(*) FROM app_costs)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_costs))
UNION ALL SELECT 'buyers_without_visit', (SELECT count(DISTINCT user_id) FROM app_orders
         WHERE user_id NOT IN (SELECT user_id FROM app_visits WHERE user_id IS NOT NULL))
UNION ALL SELECT 'visitors_without_order', (SELECT count(DISTINCT user_id) FROM app_visits
         WHERE user_id NOT IN (SELECT user_id FROM app_orders WHERE user_id IS NOT NULL))
UNION ALL SELECT 'sessions_without_end', (SELECT count(*) FROM app_visits WHERE session_end IS NULL)
UNION ALL SELECT 'sessions_ending_before_start', (SELECT count(*) FROM app_visits WHERE session_end < session_start)
UNION ALL SELECT 'split_cost_pairs', (SELECT count(*) FROM (SELECT dt, channel FROM app_costs GROUP BY 1, 2
                                                            HAVING count(*) > 1))
"""
