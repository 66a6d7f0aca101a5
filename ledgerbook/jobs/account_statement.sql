-- Legs of account 10001 in January 2018 with signed amounts and the day's net.
WITH legs AS (
  SELECT oper_date, credit_account_rk, debet_account_rk, 'C' AS side, credit_account_rk AS account_rk,
         debet_account_rk AS counter_account_rk, -credit_amount AS signed_amount FROM ds_posting
  UNION ALL
  SELECT oper_date, credit_account_rk, debet_account_rk, 'D', debet_account_rk, credit_account_rk, debet_amount
  FROM ds_posting
), mine AS (
  SELECT * FROM legs WHERE account_rk = 10001 AND oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
)
SELECT oper_date, credit_account_rk, debet_account_rk, side, counter_account_rk,
       CAST(signed_amount AS DECIMAL(20,4)) AS signed_amount,
       CAST(coalesce(sum(signed_amount) OVER (PARTITION BY oper_date), 0) AS DECIMAL(29,4)) AS day_net
FROM mine
