-- Posting extremes of 2018-01-20 over the loaded postings.
SELECT oper_date, max(credit_amount) AS max_credit_amount, min(credit_amount) AS min_credit_amount,
       max(debet_amount) AS max_debet_amount, min(debet_amount) AS min_debet_amount
FROM ds_posting WHERE oper_date = DATE '2018-01-20' GROUP BY oper_date
