-- Every posting leg with its account's currency, currency class, single rate
-- in force and amount in roubles; NULLs when the account has no or several
-- versions valid that day.
WITH legs AS (
  SELECT oper_date, credit_account_rk, debet_account_rk, 'C' AS side, credit_account_rk AS account_rk, credit_amount AS amount FROM ds_posting
  UNION ALL
  SELECT oper_date, credit_account_rk, debet_account_rk, 'D', debet_account_rk, debet_amount FROM ds_posting
), ver AS (
  SELECT l.oper_date, l.account_rk, count(*) AS n, min(a.currency_rk) AS currency_rk
  FROM (SELECT DISTINCT oper_date, account_rk FROM legs) l
  JOIN ds_account a ON a.account_rk = l.account_rk AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
  GROUP BY 1, 2
), one AS (SELECT oper_date, account_rk, currency_rk FROM ver WHERE n = 1),
cls AS (
  SELECT o.oper_date, o.currency_rk, bool_or(coalesce(c.currency_code IN ('643', '810'), false)) AS is_local
  FROM (SELECT DISTINCT oper_date, currency_rk FROM one) o
  JOIN ds_currency c ON c.currency_rk = o.currency_rk AND o.oper_date BETWEEN c.data_actual_date AND c.data_actual_end_date
  GROUP BY 1, 2
), rt AS (
  SELECT o.oper_date, o.currency_rk, CASE WHEN count(*) = 1 THEN min(r.reduced_cource) END AS rate
  FROM (SELECT DISTINCT oper_date, currency_rk FROM one) o
  JOIN ds_rate r ON r.currency_rk = o.currency_rk AND o.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  GROUP BY 1, 2
)
SELECT l.oper_date, l.credit_account_rk, l.debet_account_rk, l.side, l.account_rk, o.currency_rk, c.is_local, t.rate,
       l.amount,
       CAST(CASE WHEN c.is_local THEN l.amount WHEN NOT c.is_local THEN l.amount * t.rate END AS DECIMAL(34,12)) AS amount_rub
FROM legs l
LEFT JOIN one o ON o.oper_date = l.oper_date AND o.account_rk = l.account_rk
LEFT JOIN cls c ON c.oper_date = o.oper_date AND c.currency_rk = o.currency_rk
LEFT JOIN rt t ON t.oper_date = o.oper_date AND t.currency_rk = o.currency_rk
