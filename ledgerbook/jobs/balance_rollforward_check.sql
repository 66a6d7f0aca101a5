-- Opening balance plus own-currency turnover against the month-end extract,
-- per account version valid on the last day of January, February and March 2018.
WITH months AS (
  SELECT * FROM (VALUES (DATE '2018-01-01', DATE '2018-01-31', DATE '2017-12-31'),
                        (DATE '2018-02-01', DATE '2018-02-28', DATE '2018-01-31'),
                        (DATE '2018-03-01', DATE '2018-03-31', DATE '2018-02-28')) AS t(month, month_end, prev_end)
), legs AS (
  SELECT oper_date, credit_account_rk AS account_rk, credit_amount AS c, CAST(NULL AS DECIMAL(19,4)) AS d FROM ds_posting
  UNION ALL
  SELECT oper_date, debet_account_rk, NULL, debet_amount FROM ds_posting
), pairs AS (
  SELECT l.oper_date, l.account_rk, l.c, l.d
  FROM legs l
  JOIN ds_account a ON a.account_rk = l.account_rk
   AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
   AND date_trunc('month', a.data_actual_date) = date_trunc('month', l.oper_date)
  LEFT JOIN ds_rate r ON r.currency_rk = a.currency_rk
   AND l.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  WHERE l.oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
), mt AS (
  SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month, account_rk,
         coalesce(sum(c), 0) AS cr, coalesce(sum(d), 0) AS dr
  FROM pairs GROUP BY 1, 2
), base AS (
  SELECT m.month, a.account_rk, a.data_actual_date AS version_date, a.char_type,
         o.balance_out AS opening, c.balance_out AS closing_actual,
         CAST(coalesce(t.cr, 0) AS DECIMAL(29,4)) AS credit_turnover,
         CAST(coalesce(t.dr, 0) AS DECIMAL(29,4)) AS debit_turnover
  FROM months m
  JOIN ds_account a ON m.month_end BETWEEN a.data_actual_date AND a.data_actual_end_date
  LEFT JOIN ds_balance o ON o.account_rk = a.account_rk AND o.on_date = m.prev_end
  LEFT JOIN ds_balance c ON c.account_rk = a.account_rk AND c.on_date = m.month_end
  LEFT JOIN mt t ON t.account_rk = a.account_rk AND t.month = m.month
)
SELECT month, account_rk, version_date, char_type, opening, credit_turnover, debit_turnover,
       CAST(CASE WHEN char_type = 'A' THEN opening - credit_turnover + debit_turnover
                 WHEN char_type = 'P' THEN opening + credit_turnover - debit_turnover END AS DECIMAL(30,4)) AS closing_expected,
       closing_actual,
       CAST(closing_actual - CASE WHEN char_type = 'A' THEN opening - credit_turnover + debit_turnover
                                  WHEN char_type = 'P' THEN opening + credit_turnover - debit_turnover END AS DECIMAL(31,4)) AS difference
FROM base
