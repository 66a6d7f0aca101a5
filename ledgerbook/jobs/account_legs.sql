-- Both legs of every loaded posting.
SELECT oper_date, credit_account_rk, debet_account_rk, 'C' AS side, credit_account_rk AS account_rk,
       debet_account_rk AS counter_account_rk, credit_amount AS amount FROM ds_posting
UNION ALL
SELECT oper_date, credit_account_rk, debet_account_rk, 'D', debet_account_rk, credit_account_rk, debet_amount
FROM ds_posting
