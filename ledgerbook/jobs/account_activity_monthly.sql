-- Legs, credit legs, active days and counterparties per account and month.
WITH legs AS (
  SELECT oper_date, 'C' AS side, credit_account_rk AS account_rk, debet_account_rk AS counter FROM ds_posting
  UNION ALL
  SELECT oper_date, 'D', debet_account_rk, credit_account_rk FROM ds_posting
)
SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month, account_rk, count(*) AS legs,
       count(*) FILTER (WHERE side = 'C') AS credit_legs, count(DISTINCT oper_date) AS active_days,
       count(DISTINCT counter) AS counterparties
FROM legs GROUP BY 1, 2
