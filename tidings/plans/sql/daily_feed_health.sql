WITH arrivals AS (
    SELECT
        file_name,
        ((arrived_at AT TIME ZONE 'UTC')::DATE - $file_date)::INTEGER AS delay,
        row_number() OVER (PARTITION BY line ORDER BY arrived_at, file_name) AS copy
    FROM daily_lines
)
SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (delay > 0) AS late_lines,
    max(delay) AS max_delay_days,
    count(*) FILTER (copy > 1) AS resent_lines
FROM arrivals
GROUP BY file_name
