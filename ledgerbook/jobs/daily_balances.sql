-- Balance of every account version on every day of January to March 2018.
WITH days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2018-01-01', DATE '2018-04-01', INTERVAL 1 DAY) t(d)
), held AS (
  SELECT d, a.*, (SELECT max(b.on_date) FROM ds_balance b
                  WHERE b.account_rk = a.account_rk AND b.on_date <= d AND b.balance_out IS NOT NULL) AS anchor_date
  FROM days JOIN ds_account a ON d BETWEEN a.data_actual_date AND a.data_actual_end_date
), moves AS (
  SELECT oper_date, account_rk, sum(v) AS v FROM (
    SELECT oper_date, debet_account_rk AS account_rk, coalesce(debet_amount, 0) AS v FROM ds_posting
    UNION ALL
    SELECT oper_date, credit_account_rk, -coalesce(credit_amount, 0) FROM ds_posting)
  GROUP BY ALL
), moved AS (
  SELECT h.d, h.account_rk, h.data_actual_date, sum(m.v) AS v
  FROM held h JOIN moves m ON m.account_rk = h.account_rk AND m.oper_date <= h.d
    AND (h.anchor_date IS NULL OR m.oper_date > h.anchor_date)
  GROUP BY ALL
), amounts AS (
  SELECT h.*, CASE h.char_type WHEN 'A' THEN coalesce(b.balance_out, 0) + coalesce(m.v, 0)
                               WHEN 'P' THEN coalesce(b.balance_out, 0) - coalesce(m.v, 0) END AS balance
  FROM held h
  LEFT JOIN ds_balance b ON b.account_rk = h.account_rk AND b.on_date = h.anchor_date
  LEFT JOIN moved m ON m.d = h.d AND m.account_rk = h.account_rk AND m.data_actual_date = h.data_actual_date
), rouble AS (
  SELECT DISTINCT d, currency_rk FROM days JOIN ds_currency ON d BETWEEN data_actual_date AND data_actual_end_date
  WHERE currency_code IN ('643', '810')
), rates AS (
  SELECT d, currency_rk, CASE WHEN count(*) = 1 THEN min(reduced_cource) END AS rate
  FROM days JOIN ds_rate ON d BETWEEN data_actual_date AND data_actual_end_date GROUP BY ALL
)
SELECT a.d AS on_date, a.account_rk, a.data_actual_date AS version_date, a.anchor_date,
       CAST(a.balance AS DECIMAL(29,4)) AS balance,
       CASE WHEN l.d IS NOT NULL THEN CAST(a.balance AS DECIMAL(38,12))
            ELSE CAST(CAST(a.balance AS DECIMAL(23,4)) * r.rate AS DECIMAL(38,12)) END AS balance_rub
FROM amounts a
LEFT JOIN rouble l ON l.d = a.d AND l.currency_rk = a.currency_rk
LEFT JOIN rates r ON r.d = a.d AND r.currency_rk = a.currency_rk
