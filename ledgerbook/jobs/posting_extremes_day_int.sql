-- Posting extremes of 2018-01-20 rounded half to even to integers.
SELECT oper_date, CAST(round_even(max(credit_amount), 0) AS INTEGER) AS max_credit_amount,
       CAST(round_even(min(credit_amount), 0) AS INTEGER) AS min_credit_amount,
       CAST(round_even(max(debet_amount), 0) AS INTEGER) AS max_debet_amount,
       CAST(round_even(min(debet_amount), 0) AS INTEGER) AS min_debet_amount
FROM ds_posting WHERE oper_date = DATE '2018-01-20' GROUP BY oper_date
