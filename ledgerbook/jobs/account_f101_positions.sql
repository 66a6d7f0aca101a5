-- Account positions behind the corrected trial balance as of 2018-01-31.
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
  LEFT JOIN ds_rate r ON r.currency_rk = a.currency_rk AND l.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  WHERE l.oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
), mt AS (
  SELECT account_rk, CAST(coalesce(sum(c * k), 0) AS DECIMAL(34,12)) AS cr, CAST(coalesce(sum(d * k), 0) AS DECIMAL(34,12)) AS dr
  FROM pairs GROUP BY 1
), pos AS (
  SELECT a.account_rk, a.data_actual_date, s.start_date AS chart_start_date, cur.data_actual_date AS currency_date,
         r.data_actual_date AS rate_date, s.chapter, substr(a.account_number, 1, 5) AS ledger_account,
         a.char_type AS characteristic, coalesce(cur.currency_code IN ('643', '810'), false) AS is_local,
         CAST(CASE WHEN coalesce(cur.currency_code IN ('643', '810'), false) THEN coalesce(b.balance_out, 0)
                   ELSE coalesce(b.balance_out, 0) * coalesce(r.reduced_cource, 1) END AS DECIMAL(34,12)) AS balance_in,
         coalesce(t.dr, 0) AS turn_deb, coalesce(t.cr, 0) AS turn_cre
  FROM ds_account a
  JOIN ds_chart s ON substr(a.account_number, 1, 5) = CAST(s.ledger_account AS VARCHAR)
                 AND DATE '2018-01-31' BETWEEN s.start_date AND s.end_date
  JOIN ds_currency cur ON cur.currency_rk = a.currency_rk AND DATE '2018-01-31' BETWEEN cur.data_actual_date AND cur.data_actual_end_date
  LEFT JOIN ds_balance b ON b.account_rk = a.account_rk AND b.on_date = DATE '2017-12-31'
  LEFT JOIN ds_rate r ON r.currency_rk = a.currency_rk AND DATE '2018-01-31' BETWEEN r.data_actual_date AND r.data_actual_end_date
  LEFT JOIN mt t ON t.account_rk = a.account_rk
  WHERE DATE '2018-01-31' BETWEEN a.data_actual_date AND a.data_actual_end_date
)
SELECT *, CAST(CASE WHEN characteristic = 'A' THEN balance_in - turn_cre + turn_deb
                    WHEN characteristic = 'P' THEN balance_in + turn_cre - turn_deb ELSE 0 END AS DECIMAL(34,12)) AS balance_out
FROM pos
