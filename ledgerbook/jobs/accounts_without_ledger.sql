-- Account versions whose prefix matches no chart version valid on their start.
SELECT a.account_rk, a.data_actual_date, substr(a.account_number, 1, 5) AS prefix,
       EXISTS (SELECT 1 FROM ds_chart k WHERE CAST(k.ledger_account AS VARCHAR) = substr(a.account_number, 1, 5)) AS known_prefix
FROM ds_account a
WHERE NOT EXISTS (SELECT 1 FROM ds_chart s WHERE CAST(s.ledger_account AS VARCHAR) = substr(a.account_number, 1, 5)
                  AND a.data_actual_date BETWEEN s.start_date AND s.end_date)
