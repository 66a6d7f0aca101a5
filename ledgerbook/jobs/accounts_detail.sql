-- The loaded accounts detail table.
SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code FROM ds_account
