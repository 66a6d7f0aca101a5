-- Extract files of each table in apply order.
WITH lines AS (
  SELECT 'ft_posting_f' AS table_name, file_name, row_no, file_ts FROM ft_posting_f
  UNION ALL SELECT 'ft_balance_f', file_name, row_no, file_ts FROM ft_balance_f
  UNION ALL SELECT 'md_account_d', file_name, row_no, file_ts FROM md_account_d
  UNION ALL SELECT 'md_currency_d', file_name, row_no, file_ts FROM md_currency_d
  UNION ALL SELECT 'md_exchange_rate_d', file_name, row_no, file_ts FROM md_exchange_rate_d
  UNION ALL SELECT 'md_ledger_account_s', file_name, row_no, file_ts FROM md_ledger_account_s
), files AS (
  SELECT table_name, file_name, min(file_ts) AS file_ts, count(*) AS lines,
         CAST(min(row_no) AS INTEGER) AS first_row_no, CAST(max(row_no) AS INTEGER) AS last_row_no
  FROM lines GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY table_name ORDER BY file_ts, file_name) AS INTEGER) AS apply_order
FROM files
