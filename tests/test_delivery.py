"""Delivery reports against their reference SQL, on the regular and the odd tables."""

import pytest

from ledgerlens.plans import delivery
from tests.compare import check_against_sql
from tests.conftest import duck_for


RETENTION_SQL = """
WITH e AS (SELECT * FROM delivery_events WHERE city_id = 7 AND user_id IS NOT NULL),
u AS (SELECT DISTINCT user_id, first_date, CAST(date_trunc('month', first_date) AS DATE) AS m FROM e
      WHERE first_date BETWEEN '{start}' AND '2021-06-24'),
a AS (SELECT DISTINCT user_id, log_date FROM e WHERE log_date BETWEEN '{start}' AND '{end}'),
d AS (SELECT {group} log_date - first_date AS day_since_install, count(DISTINCT user_id) AS retained_users
      FROM u JOIN a USING (user_id) WHERE log_date - first_date BETWEEN 0 AND 7 GROUP BY ALL)
SELECT {group} day_since_install, retained_users,
       round(retained_users / max(retained_users) OVER ({part} ORDER BY day_since_install), 2) AS retention_rate FROM d
"""


@pytest.mark.parametrize("start,end", [("2021-05-01", "2021-06-30"), ("2021-04-15", "2021-07-14")])
def test_retention_from_bitmaps_equals_joining_users_to_their_activity(spark, data_dir, start, end):
    duck = duck_for(data_dir)
    check_against_sql(delivery.retention_curve(spark, data_dir, start=start, end=end), duck,
                      RETENTION_SQL.format(group="", part="", start=start, end=end), key_count=1)
    check_against_sql(delivery.retention_curve(spark, data_dir, start=start, end=end, by="month")
                      .withColumnRenamed("cohort_month", "m"), duck,
                      RETENTION_SQL.format(group="m,", part="PARTITION BY m", start=start, end=end), key_count=2)
