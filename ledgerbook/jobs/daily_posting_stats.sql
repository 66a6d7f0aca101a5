-- Daily posting statistics over the loaded postings.
SELECT oper_date, count(*) AS postings,
       CAST(coalesce(sum(credit_amount), 0) AS DECIMAL(29,4)) AS credit_total,
       CAST(coalesce(sum(debet_amount), 0) AS DECIMAL(29,4)) AS debet_total,
       count(*) FILTER (WHERE credit_amount IS NULL) AS null_credit,
       count(*) FILTER (WHERE debet_amount IS NULL) AS null_debet,
       count(DISTINCT credit_account_rk) AS credit_accounts,
       count(DISTINCT debet_account_rk) AS debet_accounts,
       count(*) FILTER (WHERE credit_account_rk = debet_account_rk) AS self_postings
FROM ds_posting GROUP BY oper_date
