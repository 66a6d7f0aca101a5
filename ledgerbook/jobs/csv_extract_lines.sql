-- Every distinct extract line as the text fields a CSV extract file holds:
-- ISO dates, decimals at their scale, text unchanged, NULL or empty as NULL.
SELECT DISTINCT 'ft_posting_f' AS table_name, file_name, row_no,
       [nullif(CAST(oper_date AS VARCHAR), ''), nullif(CAST(credit_account_rk AS VARCHAR), ''),
        nullif(CAST(debet_account_rk AS VARCHAR), ''), nullif(CAST(credit_amount AS VARCHAR), ''),
        nullif(CAST(debet_amount AS VARCHAR), '')] AS fields
FROM ft_posting_f
UNION ALL
SELECT DISTINCT 'ft_balance_f', file_name, row_no,
       [nullif(on_date, ''), nullif(CAST(account_rk AS VARCHAR), ''), nullif(CAST(currency_rk AS VARCHAR), ''),
        nullif(CAST(balance_out AS VARCHAR), '')]
FROM ft_balance_f
UNION ALL
SELECT DISTINCT 'md_account_d', file_name, row_no,
       [nullif(CAST(data_actual_date AS VARCHAR), ''), nullif(CAST(data_actual_end_date AS VARCHAR), ''),
        nullif(CAST(account_rk AS VARCHAR), ''), nullif(account_number, ''), nullif(char_type, ''),
        nullif(CAST(currency_rk AS VARCHAR), ''), nullif(currency_code, '')]
FROM md_account_d
UNION ALL
SELECT DISTINCT 'md_currency_d', file_name, row_no,
       [nullif(CAST(currency_rk AS VARCHAR), ''), nullif(CAST(data_actual_date AS VARCHAR), ''),
        nullif(CAST(data_actual_end_date AS VARCHAR), ''), nullif(currency_code, ''), nullif(code_iso_char, '')]
FROM md_currency_d
UNION ALL
SELECT DISTINCT 'md_exchange_rate_d', file_name, row_no,
       [nullif(CAST(data_actual_date AS VARCHAR), ''), nullif(CAST(data_actual_end_date AS VARCHAR), ''),
        nullif(CAST(currency_rk AS VARCHAR), ''), nullif(CAST(reduced_cource AS VARCHAR), ''), nullif(code_iso_num, '')]
FROM md_exchange_rate_d
UNION ALL
SELECT DISTINCT 'md_ledger_account_s', file_name, row_no,
       [nullif(chapter, ''), nullif(chapter_name, ''), nullif(CAST(section_number AS VARCHAR), ''), nullif(section_name, ''),
        nullif(subsection_name, ''), nullif(CAST(ledger1_account AS VARCHAR), ''), nullif(ledger1_account_name, ''),
        nullif(CAST(ledger_account AS VARCHAR), ''), nullif(ledger_account_name, ''), nullif(characteristic, ''),
        nullif(CAST(is_resident AS VARCHAR), ''), nullif(CAST(is_reserve AS VARCHAR), ''), nullif(CAST(is_reserved AS VARCHAR), ''),
        nullif(CAST(is_loan AS VARCHAR), ''), nullif(CAST(is_reserved_assets AS VARCHAR), ''),
        nullif(CAST(is_overdue AS VARCHAR), ''), nullif(CAST(is_interest AS VARCHAR), ''), nullif(pair_account, ''),
        nullif(CAST(start_date AS VARCHAR), ''), nullif(CAST(end_date AS VARCHAR), ''), nullif(CAST(is_rub_only AS VARCHAR), ''),
        nullif(min_term, ''), nullif(min_term_measure, ''), nullif(max_term, ''), nullif(max_term_measure, ''),
        nullif(ledger_acc_full_name_translit, ''), nullif(is_revaluation, ''), nullif(is_correct, '')]
FROM md_ledger_account_s
