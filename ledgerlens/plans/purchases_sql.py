"""Reference SQL (DuckDB dialect) stating what the payer-analytics reports return."""

_BUYS = "(SELECT DISTINCT * FROM app_orders)"
_SESSIONS = "(SELECT DISTINCT * FROM app_visits)"
_PER_USER_BUYS = f"""b AS (SELECT user_id, count(*) AS purchases, sum(revenue) AS revenue FROM {_BUYS}
      WHERE user_id IS NOT NULL GROUP BY user_id)"""

PURCHASE_SUMMARY = f"""
SELECT count(*) AS purchases, count(DISTINCT user_id) AS buyers, count(revenue) AS amounts,
       sum(revenue) AS total_revenue, min(revenue) AS min_amount, max(revenue) AS max_amount,
       avg(revenue) AS mean_amount, quantile_cont(revenue, 0.5) AS median_amount,
       stddev_samp(revenue) AS std_amount
FROM {_BUYS}
"""

ZERO_PURCHASE_SHARE = f"""
WITH b AS (SELECT * FROM {_BUYS} WHERE revenue IS NOT NULL),
u AS (SELECT user_id, max(abs(revenue)) AS top FROM b WHERE user_id IS NOT NULL GROUP BY user_id),
uu AS (SELECT count(*) AS buyers, count(*) FILTER (WHERE top = 0) AS zero_only_buyers FROM u),
r AS (SELECT count(*) AS purchases, count(*) FILTER (WHERE revenue = 0) AS zero_purchases FROM b)
SELECT purchases, zero_purchases, zero_purchases / NULLIF(purchases, 0) AS zero_share, buyers, zero_only_buyers,
       zero_only_buyers / NULLIF(buyers, 0) AS zero_only_share
FROM r, uu
"""

PAYER_ACTIVITY = f"""
WITH s AS (SELECT user_id, count(*) AS sessions FROM {_SESSIONS} WHERE user_id IS NOT NULL GROUP BY user_id),
{_PER_USER_BUYS},
u AS (SELECT coalesce(s.sessions, 0) AS sessions, coalesce(b.purchases, 0) AS purchases,
             coalesce(b.revenue, 0.0) AS revenue
      FROM s FULL JOIN b USING (user_id)),
g AS (SELECT CASE WHEN revenue > 0 THEN 'payer' ELSE 'non_payer' END AS user_class, count(*) AS users,
             sum(sessions) AS sessions, sum(purchases) AS purchases, sum(revenue) AS revenue
      FROM u GROUP BY 1)
SELECT user_class, users, sessions, purchases, revenue, sessions / NULLIF(users, 0) AS sessions_per_user,
       purchases / NULLIF(users, 0) AS purchases_per_user, revenue / NULLIF(users, 0) AS revenue_per_user
FROM g
"""

PAYER_SHARE_BY_SEGMENT = f"""
WITH f AS (SELECT user_id, min({{'ts': session_start, 'c': channel, 'r': region, 'd': device}}) AS f
           FROM {_SESSIONS} WHERE user_id IS NOT NULL GROUP BY user_id),
{_PER_USER_BUYS},
u AS (SELECT f.f.r AS region, f.f.d AS device, b.purchases, b.revenue FROM f LEFT JOIN b USING (user_id)),
g AS (SELECT GROUPING(region, device) AS gid, region, device, count(*) AS users,
             count(*) FILTER (WHERE revenue > 0) AS payers, coalesce(sum(purchases), 0) AS purchases,
             coalesce(sum(revenue), 0.0) AS revenue
      FROM u GROUP BY ROLLUP (region, device))
SELECT CASE gid WHEN 3 THEN 'all' WHEN 1 THEN 'region' ELSE 'region_device' END AS level, region, device,
       users, payers, payers / NULLIF(users, 0) AS payer_share, purchases, revenue,
       revenue / NULLIF(purchases, 0) AS mean_purchase, revenue / NULLIF(payers, 0) AS revenue_per_payer
FROM g
"""
