-- Per extract file of the six extracts: lines read and rejected, keys
-- inserted and updated, repeats of a key within the file.
WITH p AS (
  SELECT 'ft_posting_f' AS table_name, file_name, file_ts, row_no,
         oper_date IS NULL OR credit_account_rk IS NULL OR debet_account_rk IS NULL AS rejected,
         CAST(oper_date AS VARCHAR) || '|' || CAST(credit_account_rk AS VARCHAR) || '|' || CAST(debet_account_rk AS VARCHAR) AS k
  FROM ft_posting_f
  UNION ALL
  SELECT 'ft_balance_f', file_name, file_ts, row_no, on_date IS NULL OR account_rk IS NULL,
         CAST(on_date AS VARCHAR) || '|' || CAST(account_rk AS VARCHAR)
  FROM balance_parsed
  UNION ALL
  SELECT 'md_account_d', file_name, file_ts, row_no,
         data_actual_date IS NULL OR data_actual_end_date IS NULL OR account_rk IS NULL OR account_number IS NULL
         OR char_type IS NULL OR currency_rk IS NULL OR currency_code IS NULL
         OR length(account_number) > 20 OR length(char_type) > 1 OR length(currency_code) > 4,
         CAST(data_actual_date AS VARCHAR) || '|' || CAST(account_rk AS VARCHAR)
  FROM account_clean
  UNION ALL
  SELECT 'md_currency_d', file_name, file_ts, row_no,
         currency_rk IS NULL OR data_actual_date IS NULL OR coalesce(length(currency_code), 0) > 14
         OR coalesce(length(code_iso_char), 0) > 14,
         CAST(currency_rk AS VARCHAR) || '|' || CAST(data_actual_date AS VARCHAR)
  FROM currency_clean
  UNION ALL
  SELECT 'md_exchange_rate_d', file_name, file_ts, row_no, data_actual_date IS NULL OR currency_rk IS NULL,
         CAST(data_actual_date AS VARCHAR) || '|' || CAST(currency_rk AS VARCHAR)
  FROM md_exchange_rate_d
  UNION ALL
  SELECT 'md_ledger_account_s', file_name, file_ts, row_no,
         ledger_account IS NULL OR start_date IS NULL OR coalesce(length(chapter), 0) > 3
         OR coalesce(length(characteristic), 0) > 10 OR coalesce(length(pair_account), 0) > 5
         OR coalesce(length(ledger_account_name), 0) > 173 OR coalesce(length(min_term), 0) > 3
         OR coalesce(length(min_term_measure), 0) > 3 OR coalesce(length(max_term), 0) > 3
         OR coalesce(length(max_term_measure), 0) > 3 OR coalesce(length(ledger_acc_full_name_translit), 0) > 3
         OR coalesce(length(is_revaluation), 0) > 3 OR coalesce(length(is_correct), 0) > 3,
         CAST(ledger_account AS VARCHAR) || '|' || CAST(start_date AS VARCHAR)
  FROM chart_clean
), files AS (
  SELECT table_name, file_name, min(file_ts) AS file_ts, count(*) AS rows_read,
         count(*) FILTER (WHERE coalesce(rejected, false)) AS rows_rejected
  FROM p GROUP BY 1, 2
), kf AS (
  SELECT table_name, k, file_name, min(file_ts) AS file_ts, count(DISTINCT row_no) AS n
  FROM p WHERE NOT coalesce(rejected, false) GROUP BY 1, 2, 3
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, k ORDER BY file_ts, file_name) AS rk FROM kf
)
SELECT f.table_name, f.file_name, f.file_ts, f.rows_read, f.rows_rejected,
       coalesce(count(*) FILTER (WHERE x.rk = 1), 0) AS keys_inserted,
       coalesce(count(*) FILTER (WHERE x.rk > 1), 0) AS keys_updated,
       CAST(coalesce(sum(x.n - 1), 0) AS BIGINT) AS repeats_in_file
FROM files f LEFT JOIN firsts x ON x.table_name = f.table_name AND x.file_name = f.file_name
GROUP BY 1, 2, 3, 4, 5
