-- Lines read and rejected (repeats included) and keys loaded, per extract.
SELECT 'ft_posting_f' AS table_name, (SELECT count(*) FROM ft_posting_f) AS rows_read,
       (SELECT count(*) FROM ft_posting_f WHERE oper_date IS NULL OR credit_account_rk IS NULL OR debet_account_rk IS NULL) AS rows_rejected,
       (SELECT count(*) FROM ds_posting) AS rows_loaded
UNION ALL
SELECT 'ft_balance_f', (SELECT count(*) FROM ft_balance_f),
       (SELECT count(*) FROM balance_parsed WHERE on_date IS NULL OR account_rk IS NULL),
       (SELECT count(*) FROM ds_balance)
UNION ALL
SELECT 'md_account_d', (SELECT count(*) FROM md_account_d),
       (SELECT count(*) FROM account_clean
        WHERE data_actual_date IS NULL OR data_actual_end_date IS NULL OR account_rk IS NULL OR account_number IS NULL
           OR char_type IS NULL OR currency_rk IS NULL OR currency_code IS NULL
           OR length(account_number) > 20 OR length(char_type) > 1 OR length(currency_code) > 4),
       (SELECT count(*) FROM ds_account)
UNION ALL
SELECT 'md_currency_d', (SELECT count(*) FROM md_currency_d),
       (SELECT count(*) FROM currency_clean
        WHERE currency_rk IS NULL OR data_actual_date IS NULL OR length(currency_code) > 14 OR length(code_iso_char) > 14),
       (SELECT count(*) FROM ds_currency)
UNION ALL
SELECT 'md_exchange_rate_d', (SELECT count(*) FROM md_exchange_rate_d),
       (SELECT count(*) FROM md_exchange_rate_d WHERE data_actual_date IS NULL OR currency_rk IS NULL),
       (SELECT count(*) FROM ds_rate)
UNION ALL
SELECT 'md_ledger_account_s', (SELECT count(*) FROM md_ledger_account_s),
       (SELECT count(*) FROM chart_clean
        WHERE ledger_account IS NULL OR start_date IS NULL OR length(chapter) > 3 OR length(characteristic) > 10
           OR length(pair_account) > 5 OR length(ledger_account_name) > 173 OR length(min_term) > 3
           OR length(min_term_measure) > 3 OR length(max_term) > 3 OR length(max_term_measure) > 3
           OR length(ledger_acc_full_name_translit) > 3 OR length(is_revaluation) > 3 OR length(is_correct) > 3),
       (SELECT count(*) FROM ds_chart)
