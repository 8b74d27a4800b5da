"""Reference SQL (DuckDB dialect) stating what the funding reports return."""

from ledgerlens.plans.delivery_sql import histogram_sql

_COMPANY_COLS = ("company_id, name, category_code, status, founded_at, closed_at, domain, network_username, "
                 "country_code, investment_rounds, funding_rounds, funding_total, milestones")
_ROUND_COLS = ("funding_round_id, round_company_id, funded_at, funding_round_type, raised_amount, "
               "pre_money_valuation, participants, is_first_round, is_last_round")

COMPANIES = f"SELECT DISTINCT {_COMPANY_COLS} FROM company_rounds WHERE company_id IS NOT NULL"

ROUNDS = f"""
SELECT funding_round_id, round_company_id AS company_id, funded_at, funding_round_type, raised_amount,
       pre_money_valuation, participants, is_last_round AS is_first_round, is_first_round AS is_last_round
FROM (SELECT DISTINCT {_ROUND_COLS} FROM company_rounds WHERE funding_round_id IS NOT NULL)
"""

_FUNDED = f"""
funded AS (SELECT * FROM ({COMPANIES})
           WHERE coalesce(investment_rounds > 0, false) OR coalesce(funding_rounds > 0, false)
              OR coalesce(status = 'acquired', false))
"""

FUNDED_OR_ACQUIRED = f"""
WITH {_FUNDED} SELECT company_id, name, category_code, status, funding_rounds, funding_total FROM funded
"""

BY_YEAR = """
SELECT CAST(year(funded_at) AS INTEGER) AS year, count(raised_amount) AS rounds,
       CAST(trunc(avg(raised_amount)) AS BIGINT) AS mean_raised,
       CAST(trunc(quantile_cont(raised_amount, 0.5)) AS BIGINT) AS median_raised
FROM company_rounds WHERE funded_at IS NOT NULL GROUP BY 1 HAVING count(raised_amount) > 50
"""

BY_MONTH = """
SELECT CAST(month(funded_at) AS INTEGER) AS month, count(raised_amount) AS rounds,
       CAST(trunc(quantile_cont(raised_amount, 0.5)) AS BIGINT) AS median_raised
FROM company_rounds WHERE year(funded_at) = 2013 GROUP BY 1
"""

RAISED_DESCRIBE = f"""
WITH r AS ({ROUNDS}),
s AS (SELECT count(raised_amount)::DOUBLE AS c, avg(raised_amount) AS m, stddev_samp(raised_amount) AS sd,
             min(raised_amount) AS lo, max(raised_amount) AS hi, quantile_cont(raised_amount, 0.25) AS p25,
             quantile_cont(raised_amount, 0.5) AS p50, quantile_cont(raised_amount, 0.75) AS p75 FROM r)
SELECT 'count' AS statistic, c AS value FROM s UNION ALL SELECT 'mean', m FROM s UNION ALL SELECT 'std', sd FROM s
UNION ALL SELECT 'min', lo FROM s UNION ALL SELECT 'p25', p25 FROM s UNION ALL SELECT 'p50', p50 FROM s
UNION ALL SELECT 'p75', p75 FROM s UNION ALL SELECT 'max', hi FROM s
"""

RAISED_TRIM = f"""
WITH r AS ({ROUNDS}),
q AS (SELECT quantile_cont(raised_amount, 0.25) AS lo, quantile_cont(raised_amount, 0.99) AS hi FROM r)
SELECT funding_round_id, company_id, raised_amount FROM r, q WHERE raised_amount > q.lo AND raised_amount < q.hi
"""

ROUND_COUNT_DISTRIBUTION = f"""
WITH {_FUNDED}, f AS (SELECT * FROM funded WHERE funding_rounds IS NOT NULL)
SELECT funding_rounds, count(*) AS companies, 100.0 * count(*) / (SELECT count(*) FROM f) AS pct
FROM f GROUP BY funding_rounds
"""

ROUNDS_BY_STATUS = f"""
WITH {_FUNDED}
SELECT status, avg(funding_rounds) AS mean_rounds, round((SELECT avg(funding_rounds) FROM funded), 3) AS overall_mean
FROM funded WHERE status IS NOT NULL GROUP BY status
"""

CATEGORY_COUNTS = f"""
WITH {_FUNDED}, f AS (SELECT * FROM funded WHERE category_code IS NOT NULL)
SELECT category_code, count(*) AS companies, count(*) / (SELECT count(*) FROM f) AS share
FROM f GROUP BY category_code
"""

TOKEN_PRICE_ACQUISITIONS = f"""
WITH {_FUNDED}
SELECT f.company_id, min(f.name) AS name, min(f.category_code) AS category_code, max(f.funding_total) AS funding_total,
       count(DISTINCT a.id) AS deals
FROM funded f JOIN acquisitions a ON a.acquired_company_id = f.company_id
WHERE f.funding_total > 0 AND a.price_amount <= 1 GROUP BY f.company_id
"""

PRICE_FENCES = f"""
WITH {_FUNDED}, t AS ({TOKEN_PRICE_ACQUISITIONS}),
q AS (SELECT quantile_cont(funding_total, 0.25) AS q1, quantile_cont(funding_total, 0.75) AS q3 FROM t),
b AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT q1, q3, iqr, lower, upper,
       round(100.0 * (SELECT count(*) FROM funded WHERE funding_total <= lower) / (SELECT count(*) FROM funded), 2)
         AS pct_low,
       round(100.0 * (SELECT count(*) FROM funded WHERE funding_total >= upper) / (SELECT count(*) FROM funded), 2)
         AS pct_high
FROM b
"""

PRICE_BY_CATEGORY = f"""
WITH {_FUNDED},
d AS (SELECT f.category_code, a.price_amount FROM funded f JOIN acquisitions a ON a.acquired_company_id = f.company_id
      WHERE a.price_amount > 0),
cap AS (SELECT quantile_cont(price_amount, 0.99) AS cap FROM d),
cats AS (SELECT category_code FROM d WHERE category_code IS NOT NULL GROUP BY 1 HAVING count(*) >= 50)
SELECT category_code, count(*) AS deals, avg(price_amount) AS mean_price,
       quantile_cont(price_amount, 0.5)::DOUBLE AS median_price, stddev_samp(price_amount) AS std_price
FROM d WHERE category_code IN (SELECT category_code FROM cats) AND price_amount <= (SELECT cap FROM cap)
GROUP BY category_code
"""

ACQUISITION_PRICE_BOX = """
WITH v AS (SELECT price_amount::DOUBLE AS v FROM acquisitions WHERE price_amount > 0),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM v)
SELECT count(*) AS values, any_value(q1) AS q1, any_value(med) AS median, any_value(q3) AS q3,
       any_value(q3 - q1) AS iqr,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS whisker_low,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS whisker_high,
       count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v, q
"""

ACQUISITION_KEY_CHECK = """
WITH k AS (SELECT DISTINCT company_id AS id FROM company_rounds WHERE company_id IS NOT NULL),
r AS (SELECT 'acquiring' AS role, acquiring_company_id AS id FROM acquisitions
      UNION ALL SELECT 'acquired', acquired_company_id FROM acquisitions),
x AS (SELECT r.role, r.id, k.id IS NOT NULL AS known FROM r LEFT JOIN k ON r.id = k.id)
SELECT role, count(DISTINCT id) AS distinct_ids, count(DISTINCT CASE WHEN known THEN id END) AS known,
       count(DISTINCT id) - count(DISTINCT CASE WHEN known THEN id END) AS unknown,
       count_if(NOT known) AS deals_with_unknown
FROM x GROUP BY role
"""

USERNAME_MATCHES = """
WITH c AS (SELECT lower(trim(network_username, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) AS username, company_id
           FROM company_rounds),
s AS (SELECT 'people' AS source, network_username AS u FROM people
      UNION ALL SELECT 'funds', network_username FROM funds),
r AS (SELECT source, lower(trim(u, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) AS username, count(*) AS records
      FROM s GROUP BY ALL)
SELECT source, username, records, companies
FROM r JOIN (SELECT username, count(DISTINCT company_id) AS companies FROM c GROUP BY username) USING (username)
WHERE username <> ''
"""

TOTAL_HISTOGRAM = f"""
WITH f AS (SELECT CAST(funding_total AS DOUBLE) AS v FROM ({FUNDED_OR_ACQUIRED}) WHERE funding_total IS NOT NULL),
q AS (SELECT quantile_cont(v, 0.25) AS lo, quantile_cont(v, 0.99) AS hi FROM f),
k AS (SELECT v FROM f, q WHERE v > q.lo AND v < q.hi)
{histogram_sql("SELECT v FROM k", 70, "companies")}
"""
