-- Pairs of overlapping versions of one entity in the four versioned tables.
WITH v AS (
  SELECT 'md_account_d' AS table_name, account_rk AS entity_id, data_actual_date AS s,
         coalesce(data_actual_end_date, DATE '2050-12-31') AS e FROM ds_account
  UNION ALL
  SELECT 'md_currency_d', currency_rk, data_actual_date, coalesce(data_actual_end_date, DATE '2050-12-31') FROM ds_currency
  UNION ALL
  SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, coalesce(data_actual_end_date, DATE '2050-12-31') FROM ds_rate
  UNION ALL
  SELECT 'md_ledger_account_s', CAST(ledger_account AS BIGINT), start_date, coalesce(end_date, DATE '2050-12-31') FROM ds_chart
)
SELECT a.table_name, a.entity_id, a.s AS first_start, b.s AS second_start,
       CAST(date_diff('day', greatest(a.s, b.s), least(a.e, b.e)) + 1 AS INTEGER) AS overlap_days
FROM v a JOIN v b ON a.table_name = b.table_name AND a.entity_id = b.entity_id
WHERE a.s < b.s AND a.s <= b.e AND b.s <= a.e
