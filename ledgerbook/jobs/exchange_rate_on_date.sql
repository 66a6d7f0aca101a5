-- Rate in force on 2018-02-15 per currency valid that day.
WITH cur AS (SELECT DISTINCT currency_rk FROM ds_currency
             WHERE DATE '2018-02-15' BETWEEN data_actual_date AND data_actual_end_date),
r AS (SELECT currency_rk, count(*) AS n, min(reduced_cource) AS lo FROM ds_rate
      WHERE DATE '2018-02-15' BETWEEN data_actual_date AND data_actual_end_date GROUP BY 1)
SELECT c.currency_rk, coalesce(r.n, 0) AS rate_rows, CASE WHEN r.n = 1 THEN r.lo END AS reduced_cource
FROM cur c LEFT JOIN r USING (currency_rk)
