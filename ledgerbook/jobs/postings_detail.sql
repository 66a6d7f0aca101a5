-- The loaded postings detail table.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ds_posting
