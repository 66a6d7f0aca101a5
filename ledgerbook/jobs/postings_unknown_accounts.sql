-- Posting legs whose account has no version valid on the posting day.
WITH legs AS (
  SELECT oper_date, credit_account_rk, debet_account_rk, 'C' AS side, credit_account_rk AS account_rk, credit_amount AS amount FROM ds_posting
  UNION ALL
  SELECT oper_date, credit_account_rk, debet_account_rk, 'D', debet_account_rk, debet_amount FROM ds_posting
)
SELECT l.oper_date, l.credit_account_rk, l.debet_account_rk, l.side, l.account_rk,
       CASE WHEN EXISTS (SELECT 1 FROM ds_account a WHERE a.account_rk = l.account_rk)
            THEN 'no_version_on_day' ELSE 'no_account' END AS reason,
       l.amount
FROM legs l
WHERE NOT EXISTS (SELECT 1 FROM ds_account a WHERE a.account_rk = l.account_rk
                  AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date)
