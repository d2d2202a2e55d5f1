WITH lines AS (SELECT line, true AS is_back FROM event_lines UNION ALL SELECT line, false FROM daily_lines),
events AS (SELECT is_back, $flat_columns FROM (SELECT *, $fields FROM lines))
SELECT
    eventyear,
    count(*) FILTER (is_back) AS back_rows,
    count(*) FILTER (NOT is_back) AS daily_rows,
    count(*) FILTER (sourceurl != '') AS rows_with_url,
    count(DISTINCT eventid) AS distinct_ids
FROM events
GROUP BY eventyear
