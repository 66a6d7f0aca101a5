-- Account versions whose code differs from their currency row's code.
SELECT a.account_rk, a.data_actual_date, a.currency_code AS account_code, a.currency_rk,
       c.currency_code AS currency_row_code
FROM ds_account a LEFT JOIN ds_currency c ON c.currency_rk = a.currency_rk
 AND a.data_actual_date BETWEEN c.data_actual_date AND c.data_actual_end_date
WHERE c.currency_rk IS NULL OR c.currency_code IS NULL OR trim(c.currency_code) <> trim(a.currency_code)
