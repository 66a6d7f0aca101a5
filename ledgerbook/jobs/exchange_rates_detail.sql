-- The loaded exchange rates detail table.
SELECT data_actual_date, data_actual_end_date, currency_rk, reduced_cource, code_iso_num FROM ds_rate
