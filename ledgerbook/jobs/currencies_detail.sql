-- The loaded currencies detail table.
SELECT currency_rk, data_actual_date, data_actual_end_date, currency_code, code_iso_char FROM ds_currency
