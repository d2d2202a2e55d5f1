WITH expected AS (
    SELECT range::VARCHAR AS period FROM range(1979, 2006)
    UNION ALL
    SELECT strftime(range, '%Y%m') FROM range(DATE '2006-01-01', DATE '2013-01-01', INTERVAL 1 MONTH)
),
events AS (SELECT file_name, $flat_columns FROM (SELECT *, $fields FROM event_lines))
SELECT
    coalesce(period, 'other') AS period,
    count(DISTINCT file_name) AS file_count,
    count(file_name) AS line_count,
    count(*) FILTER (CASE WHEN len(period) = 4 THEN eventyear ELSE monthyear END != period::BIGINT) AS misfiled_lines
FROM expected FULL JOIN events ON period = regexp_extract(file_name, '^[0-9]*')
GROUP BY 1
