"""Reference SQL (DuckDB dialect) stating what the listing-market reports return.

DuckDB's quantile_disc returns the smallest value with at least p of the
values at or below it, the same discrete percentile the reports use."""

CLEAN_FLATS = """
SELECT f.* FROM flats f, (
  SELECT quantile_disc(total_area, 0.99) AS area, quantile_disc(rooms, 0.99) AS rooms,
         quantile_disc(balcony, 0.99) AS balcony, quantile_disc(ceiling_height, 0.99) AS ceil_hi,
         quantile_disc(ceiling_height, 0.01) AS ceil_lo FROM flats) l
WHERE f.total_area < l.area AND (f.rooms IS NULL OR f.rooms < l.rooms)
  AND (f.balcony IS NULL OR f.balcony < l.balcony)
  AND (f.ceiling_height IS NULL OR (f.ceiling_height > l.ceil_lo AND f.ceiling_height < l.ceil_hi))
"""

OUTLIER_FILTER = f"SELECT id FROM ({CLEAN_FLATS})"

_TOWN = f"""
town AS (SELECT c.*, a.first_day_exposition, a.days_exposition, a.last_price, a.last_price / c.total_area AS price_m2
         FROM ({CLEAN_FLATS}) c JOIN flat_ads a USING (id)
         WHERE c.type_id = 'K7QX' AND year(a.first_day_exposition) BETWEEN 2015 AND 2018)
"""

TIME_ON_MARKET = f"""
WITH {_TOWN},
s AS (SELECT *, CASE WHEN city_id = 'PZJM' THEN 'core' ELSE 'rest' END AS region,
             CASE WHEN days_exposition IS NULL THEN 'unsold' WHEN days_exposition BETWEEN 1 AND 30 THEN 'month'
                  WHEN days_exposition BETWEEN 31 AND 90 THEN 'quarter'
                  WHEN days_exposition BETWEEN 91 AND 180 THEN 'half_year' ELSE 'long' END AS period
      FROM town),
g AS (SELECT region, period, count(*) AS listings, round(avg(CAST(price_m2 AS DECIMAL(38,10))), 0)::DOUBLE AS avg_price_m2,
             round(avg(CAST(total_area AS DECIMAL(38,10))), 2)::DOUBLE AS avg_total_area, quantile_disc(rooms, 0.5)::DOUBLE AS median_rooms,
             quantile_disc(coalesce(balcony, 0), 0.5)::DOUBLE AS median_balcony,
             round(avg(CAST(ceiling_height AS DECIMAL(38,10))), 2)::DOUBLE AS avg_ceiling_height, quantile_disc(floor, 0.5)::DOUBLE AS median_floor,
             quantile_disc(ponds_around3000, 0.5)::DOUBLE AS median_ponds,
             quantile_disc(parks_around3000, 0.5)::DOUBLE AS median_parks,
             round(avg(CAST(airports_nearest / 1000 AS DECIMAL(38,10))), 0)::DOUBLE AS avg_airport_km,
             round(100.0 * count_if(is_apartment = 1) / count(*), 2) AS pct_apartment,
             round(100.0 * count_if(open_plan = 1) / count(*), 2) AS pct_open_plan,
             round(100.0 * count_if(rooms = 0) / count(*), 2) AS pct_studio
      FROM s GROUP BY region, period)
SELECT region, period, listings, round(listings / sum(listings) OVER (PARTITION BY region), 2) AS share,
       avg_price_m2, avg_total_area, median_rooms, median_balcony, avg_ceiling_height, median_floor, median_ponds,
       median_parks, avg_airport_km, pct_apartment, pct_open_plan, pct_studio
FROM g
"""

_SIDE = """
{name} AS (SELECT m AS month, count(*) AS n, round(avg(CAST(price_m2 AS DECIMAL(38,10))), 2)::DOUBLE AS p, round(avg(CAST(total_area AS DECIMAL(38,10))), 2)::DOUBLE AS a
           FROM (SELECT *, {month} AS m FROM town {where}) GROUP BY m),
{name}_r AS (SELECT *, round(n / sum(n) OVER (), 2) AS sh, dense_rank() OVER (ORDER BY n DESC) AS rk FROM {name})
"""

SEASONALITY = f"""
WITH {_TOWN},
{_SIDE.format(name='pub', month='month(first_day_exposition)', where='')},
{_SIDE.format(name='sold', month='month(first_day_exposition + CAST(trunc(days_exposition) AS INTEGER))',
              where='WHERE days_exposition IS NOT NULL')}
SELECT CAST(p.month AS INTEGER) AS month,
       ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август', 'Сентябрь', 'Октябрь', 'Ноябрь',
        'Декабрь'][p.month] AS month_name,
       p.n AS published, p.sh AS share_published, s.n AS sold, s.sh AS share_sold, p.p AS avg_price_m2_published,
       s.p AS avg_price_m2_sold, p.a AS avg_area_published, s.a AS avg_area_sold,
       CAST(p.rk AS INTEGER) AS rank_published, CAST(s.rk AS INTEGER) AS rank_sold
FROM pub_r p JOIN sold_r s USING (month)
"""

LOCALITY_RANKING = f"""
WITH x AS (SELECT c.*, a.days_exposition, a.last_price, l.city, a.last_price / c.total_area AS price_m2
           FROM ({CLEAN_FLATS}) c JOIN flat_ads a USING (id) LEFT JOIN localities l USING (city_id)
           WHERE l.city IS NOT NULL AND NOT (lower(l.city) LIKE 'нево%')),
g AS (SELECT city, count(*) AS listings, round(count(days_exposition) / count(*), 2) AS sold_share,
             round(avg(CAST(total_area AS DECIMAL(38,10))), 2)::DOUBLE AS avg_total_area, round(avg(CAST(price_m2 AS DECIMAL(38,10))), 2)::DOUBLE AS avg_price_m2,
             quantile_disc(floor, 0.5)::DOUBLE AS median_floor, quantile_disc(rooms, 0.5)::DOUBLE AS median_rooms,
             round(avg(CAST(ceiling_height AS DECIMAL(38,10))), 2)::DOUBLE AS avg_ceiling_height,
             quantile_disc(coalesce(balcony, 0), 0.5)::DOUBLE AS median_balcony,
             avg(days_exposition) AS d
      FROM x GROUP BY city),
r AS (SELECT *, CAST(ntile(4) OVER (ORDER BY d ASC NULLS LAST, city) AS INTEGER) AS speed_quartile FROM g)
SELECT city, listings, sold_share, avg_total_area, avg_price_m2, median_floor, median_rooms, avg_ceiling_height,
       median_balcony, round(d, 2) AS avg_days_exposition, speed_quartile
FROM r ORDER BY listings DESC, city LIMIT 15
"""

