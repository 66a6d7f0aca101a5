-- One row per account and longest run of days with one state, found by listing every day.
WITH days AS (
    SELECT account_rk, CAST(unnest(generate_series(data_actual_date, data_actual_end_date, INTERVAL 1 DAY)) AS DATE) AS day,
           data_actual_date AS began, struct_pack(account_number, char_type, currency_rk, currency_code) AS state
    FROM ds_account WHERE data_actual_date <= data_actual_end_date
), in_force AS (
    SELECT account_rk, day, arg_max(state, began) AS state FROM days GROUP BY ALL
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY account_rk, state ORDER BY day) AS INTEGER) AS run FROM in_force
), periods AS (
    SELECT account_rk, min(day) AS valid_from, max(day) AS valid_to, state FROM runs GROUP BY account_rk, state, run
)
SELECT account_rk, valid_from, valid_to, row_number() OVER (PARTITION BY account_rk ORDER BY valid_from) AS period_no,
       state.account_number, state.char_type, state.currency_rk, state.currency_code
FROM periods
