-- Every rejected extract line of the six extracts, with its sorted reasons.
SELECT DISTINCT 'ft_posting_f' AS table_name, file_name, row_no,
       list_sort(list_filter([CASE WHEN oper_date IS NULL THEN 'null:oper_date' END,
                              CASE WHEN credit_account_rk IS NULL THEN 'null:credit_account_rk' END,
                              CASE WHEN debet_account_rk IS NULL THEN 'null:debet_account_rk' END], lambda x: x IS NOT NULL)) AS reasons
FROM ft_posting_f WHERE oper_date IS NULL OR credit_account_rk IS NULL OR debet_account_rk IS NULL
UNION ALL
SELECT DISTINCT 'ft_balance_f', file_name, row_no,
       list_sort(list_filter([CASE WHEN on_text IS NULL THEN 'null:on_date' END,
                              CASE WHEN on_text IS NOT NULL AND on_date IS NULL THEN 'date:on_date' END,
                              CASE WHEN account_rk IS NULL THEN 'null:account_rk' END], lambda x: x IS NOT NULL))
FROM balance_parsed WHERE on_date IS NULL OR account_rk IS NULL
UNION ALL
SELECT DISTINCT 'md_exchange_rate_d', file_name, row_no,
       list_sort(list_filter([CASE WHEN data_actual_date IS NULL THEN 'null:data_actual_date' END,
                              CASE WHEN currency_rk IS NULL THEN 'null:currency_rk' END], lambda x: x IS NOT NULL))
FROM md_exchange_rate_d WHERE data_actual_date IS NULL OR currency_rk IS NULL
UNION ALL
SELECT DISTINCT 'md_account_d', file_name, row_no,
       list_sort(list_filter([
         CASE WHEN data_actual_date IS NULL THEN 'null:data_actual_date' END,
         CASE WHEN data_actual_end_date IS NULL THEN 'null:data_actual_end_date' END,
         CASE WHEN account_rk IS NULL THEN 'null:account_rk' END,
         CASE WHEN account_number IS NULL THEN 'null:account_number' END,
         CASE WHEN char_type IS NULL THEN 'null:char_type' END,
         CASE WHEN currency_rk IS NULL THEN 'null:currency_rk' END,
         CASE WHEN currency_code IS NULL THEN 'null:currency_code' END,
         CASE WHEN length(account_number) > 20 THEN 'width:account_number' END,
         CASE WHEN length(char_type) > 1 THEN 'width:char_type' END,
         CASE WHEN length(currency_code) > 4 THEN 'width:currency_code' END], lambda x: x IS NOT NULL))
FROM account_clean
WHERE data_actual_date IS NULL OR data_actual_end_date IS NULL OR account_rk IS NULL OR account_number IS NULL
   OR char_type IS NULL OR currency_rk IS NULL OR currency_code IS NULL
   OR length(account_number) > 20 OR length(char_type) > 1 OR length(currency_code) > 4
UNION ALL
SELECT DISTINCT 'md_currency_d', file_name, row_no,
       list_sort(list_filter([
         CASE WHEN currency_rk IS NULL THEN 'null:currency_rk' END,
         CASE WHEN data_actual_date IS NULL THEN 'null:data_actual_date' END,
         CASE WHEN length(currency_code) > 14 THEN 'width:currency_code' END,
         CASE WHEN length(code_iso_char) > 14 THEN 'width:code_iso_char' END], lambda x: x IS NOT NULL))
FROM currency_clean
WHERE currency_rk IS NULL OR data_actual_date IS NULL OR length(currency_code) > 14 OR length(code_iso_char) > 14
UNION ALL
SELECT DISTINCT 'md_ledger_account_s', file_name, row_no,
       list_sort(list_filter([
         CASE WHEN ledger_account IS NULL THEN 'null:ledger_account' END,
         CASE WHEN start_date IS NULL THEN 'null:start_date' END,
         CASE WHEN length(chapter) > 3 THEN 'width:chapter' END,
         CASE WHEN length(characteristic) > 10 THEN 'width:characteristic' END,
         CASE WHEN length(pair_account) > 5 THEN 'width:pair_account' END,
         CASE WHEN length(ledger_account_name) > 173 THEN 'width:ledger_account_name' END,
         CASE WHEN length(min_term) > 3 THEN 'width:min_term' END,
         CASE WHEN length(min_term_measure) > 3 THEN 'width:min_term_measure' END,
         CASE WHEN length(max_term) > 3 THEN 'width:max_term' END,
         CASE WHEN length(max_term_measure) > 3 THEN 'width:max_term_measure' END,
         CASE WHEN length(ledger_acc_full_name_translit) > 3 THEN 'width:ledger_acc_full_name_translit' END,
         CASE WHEN length(is_revaluation) > 3 THEN 'width:is_revaluation' END,
         CASE WHEN length(is_correct) > 3 THEN 'width:is_correct' END], lambda x: x IS NOT NULL))
FROM chart_clean
WHERE ledger_account IS NULL OR start_date IS NULL OR length(chapter) > 3 OR length(characteristic) > 10
   OR length(pair_account) > 5 OR length(ledger_account_name) > 173 OR length(min_term) > 3
   OR length(min_term_measure) > 3 OR length(max_term) > 3 OR length(max_term_measure) > 3
   OR length(ledger_acc_full_name_translit) > 3 OR length(is_revaluation) > 3 OR length(is_correct) > 3
