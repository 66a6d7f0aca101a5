-- Rouble turnover per day and account that the original fill lost.
WITH legs AS (
  SELECT oper_date, credit_account_rk AS account_rk, credit_amount AS c, CAST(NULL AS DECIMAL(19,4)) AS d FROM ds_posting
  UNION ALL
  SELECT oper_date, debet_account_rk, NULL, debet_amount FROM ds_posting
), pairs AS (
  SELECT l.oper_date, l.account_rk, l.c, l.d, r.reduced_cource AS rate
  FROM legs l
  JOIN ds_account a ON a.account_rk = l.account_rk
   AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
   AND date_trunc('month', a.data_actual_date) = date_trunc('month', l.oper_date)
  LEFT JOIN ds_rate r ON r.currency_rk = a.currency_rk
   AND l.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  WHERE l.oper_date BETWEEN DATE '2017-12-01' AND DATE '2018-03-31'
), d AS (
  SELECT oper_date AS on_date, account_rk,
         coalesce(sum(c * coalesce(rate, 1)), 0) - coalesce(sum(c * nullif(rate, 1)), 0) AS cl,
         coalesce(sum(d * coalesce(rate, 1)), 0) - coalesce(sum(d * nullif(rate, 1)), 0) AS dl
  FROM pairs GROUP BY 1, 2
)
SELECT on_date, account_rk, CAST(cl AS DECIMAL(35,12)) AS credit_rub_lost, CAST(dl AS DECIMAL(35,12)) AS debit_rub_lost
FROM d WHERE cl <> 0 OR dl <> 0
