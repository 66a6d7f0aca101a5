-- Runs of days from 2017-12-01 to 2018-03-31 without a rate in force, per currency.
WITH days AS (
  SELECT c.currency_rk, CAST(g.d AS DATE) AS day
  FROM (SELECT DISTINCT currency_rk FROM ds_currency) c,
       generate_series(DATE '2017-12-01', DATE '2018-03-31', INTERVAL 1 DAY) AS g(d)
), gaps AS (
  SELECT * FROM days x
  WHERE NOT EXISTS (SELECT 1 FROM ds_rate r WHERE r.currency_rk = x.currency_rk AND r.reduced_cource IS NOT NULL
                    AND x.day BETWEEN r.data_actual_date AND r.data_actual_end_date)
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY currency_rk ORDER BY day) AS INTEGER) AS grp FROM gaps
)
SELECT currency_rk, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY currency_rk, grp
