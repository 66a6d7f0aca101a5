-- The loaded balances detail table.
SELECT on_date, account_rk, currency_rk, balance_out FROM ds_balance
