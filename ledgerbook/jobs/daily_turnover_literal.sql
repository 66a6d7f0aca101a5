-- Daily turnover for 2018-01-15 as the original fill computed it: the rouble
-- amount is NULL when the rate is 1 or missing, and sums of nothing are NULL.
WITH legs AS (
  SELECT oper_date, credit_account_rk AS account_rk, credit_amount AS c, CAST(NULL AS DECIMAL(19,4)) AS d
  FROM ds_posting
  UNION ALL
  SELECT oper_date, debet_account_rk AS account_rk, CAST(NULL AS DECIMAL(19,4)) AS c, debet_amount AS d
  FROM ds_posting
), pairs AS (
  SELECT l.oper_date, l.account_rk, l.c, l.d, nullif(r.reduced_cource, 1) AS k
  FROM legs l
  JOIN ds_account a
    ON a.account_rk = l.account_rk
   AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
   AND date_trunc('month', a.data_actual_date) = date_trunc('month', l.oper_date)
  LEFT JOIN ds_rate r
    ON r.currency_rk = a.currency_rk
   AND l.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  WHERE l.oper_date = DATE '2018-01-15'
)
SELECT oper_date AS on_date, account_rk,
       CAST(sum(c) AS DECIMAL(19,4)) AS credit_amount,
       CAST(sum(c * k) AS DECIMAL(34,12)) AS credit_amount_rub,
       CAST(sum(d) AS DECIMAL(19,4)) AS debet_amount,
       CAST(sum(d * k) AS DECIMAL(34,12)) AS debet_amount_rub
FROM pairs
GROUP BY oper_date, account_rk
