-- The six loaded detail tables, in plain SQL over the landed extracts:
-- clean text, drop rejected lines, keep the latest line of each key by
-- (file_ts, file_name, row_no). Used as the common start of the reference
-- queries that check the Spark jobs.
posting_ok AS (
  SELECT * FROM ft_posting_f
  WHERE oper_date IS NOT NULL AND credit_account_rk IS NOT NULL AND debet_account_rk IS NOT NULL
), ds_posting AS (
  SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY oper_date, credit_account_rk, debet_account_rk
                                     ORDER BY file_ts DESC, file_name DESC, row_no DESC) AS rn
        FROM posting_ok) WHERE rn = 1
), balance_clean AS (
  SELECT CASE WHEN trim(on_date) = '' THEN NULL ELSE trim(on_date) END AS on_text,
         account_rk, currency_rk, balance_out, file_name, row_no, file_ts
  FROM ft_balance_f
), balance_parsed AS (
  SELECT coalesce(CAST(try_strptime(on_text, '%Y-%m-%d') AS DATE),
                  CAST(try_strptime(on_text, '%d.%m.%Y') AS DATE)) AS on_date, *
  FROM balance_clean
), ds_balance AS (
  SELECT on_date, account_rk, currency_rk, balance_out
  FROM (SELECT *, row_number() OVER (PARTITION BY on_date, account_rk
                                     ORDER BY file_ts DESC, file_name DESC, row_no DESC) AS rn
        FROM balance_parsed WHERE on_date IS NOT NULL AND account_rk IS NOT NULL) WHERE rn = 1
), account_clean AS (
  SELECT data_actual_date, data_actual_end_date, account_rk,
         nullif(trim(account_number), '') AS account_number,
         nullif(trim(char_type), '') AS char_type,
         currency_rk,
         nullif(trim(currency_code), '') AS currency_code,
         file_name, row_no, file_ts
  FROM md_account_d
), ds_account AS (
  SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code
  FROM (SELECT *, row_number() OVER (PARTITION BY data_actual_date, account_rk
                                     ORDER BY file_ts DESC, file_name DESC, row_no DESC) AS rn
        FROM account_clean
        WHERE data_actual_date IS NOT NULL AND data_actual_end_date IS NOT NULL AND account_rk IS NOT NULL
          AND account_number IS NOT NULL AND char_type IS NOT NULL AND currency_rk IS NOT NULL
          AND currency_code IS NOT NULL
          AND length(account_number) <= 20 AND length(char_type) <= 1 AND length(currency_code) <= 4)
  WHERE rn = 1
), currency_clean AS (
  SELECT currency_rk, data_actual_date, data_actual_end_date,
         nullif(trim(currency_code), '') AS currency_code,
         nullif(trim(code_iso_char), '') AS code_iso_char,
         file_name, row_no, file_ts
  FROM md_currency_d
), ds_currency AS (
  SELECT currency_rk, data_actual_date, data_actual_end_date, currency_code, code_iso_char
  FROM (SELECT *, row_number() OVER (PARTITION BY currency_rk, data_actual_date
                                     ORDER BY file_ts DESC, file_name DESC, row_no DESC) AS rn
        FROM currency_clean
        WHERE currency_rk IS NOT NULL AND data_actual_date IS NOT NULL
          AND coalesce(length(currency_code), 0) <= 14 AND coalesce(length(code_iso_char), 0) <= 14)
  WHERE rn = 1
), ds_rate AS (
  SELECT data_actual_date, data_actual_end_date, currency_rk, reduced_cource, code_iso_num
  FROM (SELECT data_actual_date, data_actual_end_date, currency_rk, reduced_cource,
               nullif(trim(code_iso_num), '') AS code_iso_num,
               row_number() OVER (PARTITION BY data_actual_date, currency_rk
                                  ORDER BY file_ts DESC, file_name DESC, row_no DESC) AS rn
        FROM md_exchange_rate_d
        WHERE data_actual_date IS NOT NULL AND currency_rk IS NOT NULL)
  WHERE rn = 1
), chart_clean AS (
  SELECT nullif(trim(chapter), '') AS chapter, nullif(trim(chapter_name), '') AS chapter_name,
         section_number, nullif(trim(section_name), '') AS section_name,
         nullif(trim(subsection_name), '') AS subsection_name, ledger1_account,
         nullif(trim(ledger1_account_name), '') AS ledger1_account_name, ledger_account,
         nullif(trim(ledger_account_name), '') AS ledger_account_name,
         nullif(trim(characteristic), '') AS characteristic,
         is_resident, is_reserve, is_reserved, is_loan, is_reserved_assets, is_overdue, is_interest,
         nullif(trim(pair_account), '') AS pair_account, start_date, end_date, is_rub_only,
         nullif(trim(min_term), '') AS min_term, nullif(trim(min_term_measure), '') AS min_term_measure,
         nullif(trim(max_term), '') AS max_term, nullif(trim(max_term_measure), '') AS max_term_measure,
         nullif(trim(ledger_acc_full_name_translit), '') AS ledger_acc_full_name_translit,
         nullif(trim(is_revaluation), '') AS is_revaluation,
         nullif(trim(regexp_replace(trim(is_correct), ',+$', '')), '') AS is_correct,
         file_name, row_no, file_ts
  FROM md_ledger_account_s
), chart_ok AS (
  SELECT *,
         row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY file_ts DESC, file_name DESC, row_no DESC) AS rn_last,
         row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY file_ts, file_name, row_no) AS rn_first
  FROM chart_clean
  WHERE ledger_account IS NOT NULL AND start_date IS NOT NULL
    AND coalesce(length(chapter), 0) <= 3 AND coalesce(length(characteristic), 0) <= 10
    AND coalesce(length(pair_account), 0) <= 5 AND coalesce(length(ledger_account_name), 0) <= 173
    AND coalesce(length(min_term), 0) <= 3 AND coalesce(length(min_term_measure), 0) <= 3
    AND coalesce(length(max_term), 0) <= 3 AND coalesce(length(max_term_measure), 0) <= 3
    AND coalesce(length(ledger_acc_full_name_translit), 0) <= 3
    AND coalesce(length(is_revaluation), 0) <= 3 AND coalesce(length(is_correct), 0) <= 3
), ds_chart AS (
  SELECT l.chapter, l.chapter_name, l.section_number, l.section_name, l.subsection_name,
         l.ledger1_account, l.ledger1_account_name, l.ledger_account, f.ledger_account_name,
         l.characteristic, l.is_resident, l.is_reserve, l.is_reserved, f.is_loan, l.is_reserved_assets,
         l.is_overdue, l.is_interest, l.pair_account, l.start_date, l.end_date, l.is_rub_only,
         l.min_term, l.min_term_measure, f.max_term, l.max_term_measure,
         l.ledger_acc_full_name_translit, l.is_revaluation, l.is_correct
  FROM chart_ok l JOIN chart_ok f
    ON l.ledger_account = f.ledger_account AND l.start_date = f.start_date
  WHERE l.rn_last = 1 AND f.rn_first = 1
)
