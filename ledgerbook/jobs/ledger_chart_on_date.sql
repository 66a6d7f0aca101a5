-- Chart versions valid on 2018-01-20.
SELECT ledger_account, start_date, chapter, characteristic, ledger_account_name FROM ds_chart
WHERE DATE '2018-01-20' BETWEEN start_date AND end_date
