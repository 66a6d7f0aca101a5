-- Posting lines per day that came a day after the first extract, or after month close.
WITH lines AS (SELECT DISTINCT oper_date, file_name, row_no, file_ts FROM ft_posting_f),
first AS (SELECT oper_date, min(file_ts) AS first_ts, max(file_ts) AS last_ts FROM lines GROUP BY 1)
SELECT l.oper_date, count(*) AS lines, f.first_ts, f.last_ts,
       count(*) FILTER (WHERE l.file_ts > f.first_ts + INTERVAL 24 HOUR) AS late_lines,
       count(*) FILTER (WHERE l.file_ts >= CAST(date_trunc('month', l.oper_date) + INTERVAL 1 MONTH AS TIMESTAMP)) AS after_close
FROM lines l JOIN first f USING (oper_date)
GROUP BY l.oper_date, f.first_ts, f.last_ts
