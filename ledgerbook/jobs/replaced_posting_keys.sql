-- Posting keys carried by two or more distinct accepted lines.
WITH lines AS (
  SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, file_name, row_no, file_ts
  FROM posting_ok
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY oper_date, credit_account_rk, debet_account_rk
                               ORDER BY file_ts DESC, file_name DESC, row_no DESC) AS rn
  FROM lines
)
SELECT oper_date, credit_account_rk, debet_account_rk, count(*) AS lines, count(DISTINCT file_name) AS files,
       max(credit_amount) FILTER (WHERE rn = 1) AS kept_credit,
       max(debet_amount) FILTER (WHERE rn = 1) AS kept_debet,
       CAST(coalesce(sum(credit_amount) FILTER (WHERE rn > 1), 0) AS DECIMAL(29,4)) AS lost_credit_total,
       CAST(coalesce(sum(debet_amount) FILTER (WHERE rn > 1), 0) AS DECIMAL(29,4)) AS lost_debet_total
FROM ranked GROUP BY 1, 2, 3 HAVING count(*) >= 2
