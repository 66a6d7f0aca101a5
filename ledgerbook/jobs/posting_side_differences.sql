-- Loaded postings whose two amounts differ or that are one-sided.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       CAST(debet_amount - credit_amount AS DECIMAL(20,4)) AS difference,
       (credit_amount IS NULL) <> (debet_amount IS NULL) AS one_sided
FROM ds_posting
WHERE (credit_amount IS NULL) <> (debet_amount IS NULL) OR credit_amount <> debet_amount
