-- Daily turnover of every day from 2017-12-01 to 2018-03-31 (missing rates count as 1).
WITH legs AS (
  SELECT oper_date, credit_account_rk AS account_rk, credit_amount AS c, CAST(NULL AS DECIMAL(19,4)) AS d FROM ds_posting
  UNION ALL
  SELECT oper_date, debet_account_rk, NULL, debet_amount FROM ds_posting
), pairs AS (
  SELECT l.oper_date, l.account_rk, l.c, l.d, coalesce(r.reduced_cource, 1) AS k
  FROM legs l
  JOIN ds_account a ON a.account_rk = l.account_rk
   AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
   AND date_trunc('month', a.data_actual_date) = date_trunc('month', l.oper_date)
  LEFT JOIN ds_rate r ON r.currency_rk = a.currency_rk
   AND l.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  WHERE l.oper_date BETWEEN DATE '2017-12-01' AND DATE '2018-03-31'
)
SELECT oper_date AS on_date, account_rk,
       CAST(coalesce(sum(c), 0) AS DECIMAL(19,4)) AS credit_amount,
       CAST(coalesce(sum(c * k), 0) AS DECIMAL(34,12)) AS credit_amount_rub,
       CAST(coalesce(sum(d), 0) AS DECIMAL(19,4)) AS debet_amount,
       CAST(coalesce(sum(d * k), 0) AS DECIMAL(34,12)) AS debet_amount_rub
FROM pairs GROUP BY oper_date, account_rk
