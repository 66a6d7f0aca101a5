-- Balance keys with two or more distinct accepted lines: first and final value.
WITH lines AS (SELECT DISTINCT on_date, account_rk, balance_out, file_name, row_no, file_ts
               FROM balance_parsed WHERE on_date IS NOT NULL AND account_rk IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY on_date, account_rk ORDER BY file_ts, file_name, row_no) AS rf,
             row_number() OVER (PARTITION BY on_date, account_rk ORDER BY file_ts DESC, file_name DESC, row_no DESC) AS rl
      FROM lines)
SELECT on_date, account_rk, count(*) AS versions,
       max(balance_out) FILTER (WHERE rf = 1) AS first_balance,
       max(balance_out) FILTER (WHERE rl = 1) AS final_balance,
       CAST(max(balance_out) FILTER (WHERE rl = 1) - max(balance_out) FILTER (WHERE rf = 1) AS DECIMAL(20,4)) AS change
FROM r GROUP BY 1, 2 HAVING count(*) >= 2
