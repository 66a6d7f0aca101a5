-- Accounts valid on 2018-01-31 without a usable 2017-12-31 balance.
SELECT a.account_rk, a.data_actual_date,
       CASE WHEN b.account_rk IS NULL THEN 'absent' ELSE 'null_balance' END AS reason
FROM ds_account a LEFT JOIN ds_balance b ON b.account_rk = a.account_rk AND b.on_date = DATE '2017-12-31'
WHERE DATE '2018-01-31' BETWEEN a.data_actual_date AND a.data_actual_end_date
  AND (b.account_rk IS NULL OR b.balance_out IS NULL)
