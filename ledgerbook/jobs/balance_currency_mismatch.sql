-- Balances whose currency differs from that of an account version valid that day.
SELECT b.on_date, b.account_rk, b.currency_rk AS balance_currency_rk, a.data_actual_date AS version_date,
       a.currency_rk AS account_currency_rk
FROM ds_balance b JOIN ds_account a ON a.account_rk = b.account_rk
 AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
WHERE b.currency_rk IS NULL OR b.currency_rk <> a.currency_rk
