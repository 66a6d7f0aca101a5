-- Report months of 2018-01 to 2018-03 marked by lines that arrived after 2018-02-01.
WITH marks AS (
  SELECT CAST(date_trunc('month', oper_date) AS DATE) AS from_date, 'postings' AS source
  FROM ft_posting_f WHERE file_ts > TIMESTAMP '2018-02-01 00:00:00'
  UNION ALL
  SELECT CAST(m AS DATE), 'accounts'
  FROM md_account_d, generate_series(DATE '2018-01-01', DATE '2018-03-01', INTERVAL 1 MONTH) AS g(m)
  WHERE file_ts > TIMESTAMP '2018-02-01 00:00:00'
    AND m >= date_trunc('month', data_actual_date)
    AND m <= date_trunc('month', coalesce(data_actual_end_date, DATE '2018-03-31'))
  UNION ALL
  SELECT CAST(date_trunc('month', on_date + INTERVAL 1 DAY) AS DATE), 'balances'
  FROM balance_parsed WHERE file_ts > TIMESTAMP '2018-02-01 00:00:00' AND on_date IS NOT NULL
)
SELECT from_date, source, count(*) AS lines FROM marks
WHERE from_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-01'
GROUP BY 1, 2
