-- Trial balances of January, February and March 2018, each as of its last
-- day, on the corrected daily turnover of the whole month.
WITH months AS (
  SELECT * FROM (VALUES (DATE '2018-01-01', DATE '2018-01-31', DATE '2017-12-31'),
                        (DATE '2018-02-01', DATE '2018-02-28', DATE '2018-01-31'),
                        (DATE '2018-03-01', DATE '2018-03-31', DATE '2018-02-28')) AS t(from_date, as_of, prev_end)
), legs AS (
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
  WHERE l.oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
), month_turn AS (
  SELECT CAST(date_trunc('month', oper_date) AS DATE) AS from_date, account_rk,
         CAST(coalesce(sum(c * k), 0) AS DECIMAL(34,12)) AS cr,
         CAST(coalesce(sum(d * k), 0) AS DECIMAL(34,12)) AS dr
  FROM pairs GROUP BY 1, 2
), pos AS (
  SELECT m.from_date, s.chapter, substr(a.account_number, 1, 5) AS ledger_account, a.char_type,
         coalesce(cur.currency_code IN ('643', '810'), false) AS is_local,
         CASE WHEN coalesce(cur.currency_code IN ('643', '810'), false)
              THEN CAST(coalesce(b.balance_out, 0) AS DECIMAL(34,12))
              ELSE CAST(coalesce(b.balance_out, 0) * coalesce(r.reduced_cource, 1) AS DECIMAL(34,12)) END AS o,
         coalesce(t.cr, 0) AS cr, coalesce(t.dr, 0) AS dr
  FROM months m
  JOIN ds_account a ON m.as_of BETWEEN a.data_actual_date AND a.data_actual_end_date
  JOIN ds_chart s ON substr(a.account_number, 1, 5) = CAST(s.ledger_account AS VARCHAR)
                 AND m.as_of BETWEEN s.start_date AND s.end_date
  JOIN ds_currency cur ON cur.currency_rk = a.currency_rk
                      AND m.as_of BETWEEN cur.data_actual_date AND cur.data_actual_end_date
  LEFT JOIN ds_balance b ON b.account_rk = a.account_rk AND b.on_date = m.prev_end
  LEFT JOIN ds_rate r ON r.currency_rk = a.currency_rk AND m.as_of BETWEEN r.data_actual_date AND r.data_actual_end_date
  LEFT JOIN month_turn t ON t.account_rk = a.account_rk AND t.from_date = m.from_date
), amt AS (
  SELECT *, CASE WHEN char_type = 'A' THEN o - cr + dr WHEN char_type = 'P' THEN o + cr - dr ELSE 0 END AS cl
  FROM pos
)
SELECT from_date, CAST(last_day(from_date) AS DATE) AS to_date, chapter, ledger_account, char_type AS characteristic,
       CAST(sum(CASE WHEN is_local THEN o ELSE 0 END) AS DECIMAL(34,12)) AS balance_in_rub,
       CAST(sum(CASE WHEN NOT is_local THEN o ELSE 0 END) AS DECIMAL(34,12)) AS balance_in_val,
       CAST(sum(o) AS DECIMAL(34,12)) AS balance_in_total,
       CAST(sum(CASE WHEN is_local THEN dr ELSE 0 END) AS DECIMAL(34,12)) AS turn_deb_rub,
       CAST(sum(CASE WHEN NOT is_local THEN dr ELSE 0 END) AS DECIMAL(34,12)) AS turn_deb_val,
       CAST(sum(dr) AS DECIMAL(34,12)) AS turn_deb_total,
       CAST(sum(CASE WHEN is_local THEN cr ELSE 0 END) AS DECIMAL(34,12)) AS turn_cre_rub,
       CAST(sum(CASE WHEN NOT is_local THEN cr ELSE 0 END) AS DECIMAL(34,12)) AS turn_cre_val,
       CAST(sum(cr) AS DECIMAL(34,12)) AS turn_cre_total,
       CAST(sum(CASE WHEN is_local THEN cl ELSE 0 END) AS DECIMAL(34,12)) AS balance_out_rub,
       CAST(sum(CASE WHEN NOT is_local THEN cl ELSE 0 END) AS DECIMAL(34,12)) AS balance_out_val,
       CAST(sum(cl) AS DECIMAL(34,12)) AS balance_out_total
FROM amt GROUP BY from_date, chapter, ledger_account, char_type
