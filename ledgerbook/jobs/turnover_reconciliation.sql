-- Posted credit and debit totals per day against the turnover mart's totals.
WITH legs AS (
  SELECT oper_date, credit_account_rk AS account_rk, credit_amount AS c, CAST(NULL AS DECIMAL(19,4)) AS d FROM ds_posting
  UNION ALL
  SELECT oper_date, debet_account_rk, NULL, debet_amount FROM ds_posting
), pairs AS (
  SELECT l.oper_date, l.c, l.d
  FROM legs l
  JOIN ds_account a ON a.account_rk = l.account_rk
   AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
   AND date_trunc('month', a.data_actual_date) = date_trunc('month', l.oper_date)
  LEFT JOIN ds_rate r ON r.currency_rk = a.currency_rk
   AND l.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
), mart AS (
  SELECT oper_date AS on_date, coalesce(sum(c), 0) AS mc, coalesce(sum(d), 0) AS md FROM pairs GROUP BY 1
), posted AS (
  SELECT oper_date AS on_date, coalesce(sum(credit_amount), 0) AS pc, coalesce(sum(debet_amount), 0) AS pd
  FROM ds_posting GROUP BY 1
)
SELECT on_date,
       CAST(coalesce(pc, 0) AS DECIMAL(29,4)) AS posted_credit, CAST(coalesce(mc, 0) AS DECIMAL(29,4)) AS mart_credit,
       CAST(coalesce(mc, 0) - coalesce(pc, 0) AS DECIMAL(30,4)) AS credit_difference,
       CAST(coalesce(pd, 0) AS DECIMAL(29,4)) AS posted_debit, CAST(coalesce(md, 0) AS DECIMAL(29,4)) AS mart_debit,
       CAST(coalesce(md, 0) - coalesce(pd, 0) AS DECIMAL(30,4)) AS debit_difference
FROM posted FULL JOIN mart USING (on_date)
