WITH events AS (SELECT line_id, arrived_at, $flat_columns FROM (SELECT *, $fields FROM daily_lines))
SELECT
    (row_number() OVER (ORDER BY avgtone DESC, eventid NULLS LAST, line_id))::INTEGER AS tone_rank,
    line_id, actor2code, actor2name, actor2countrycode, avgtone
FROM events
WHERE isfinite(avgtone)
QUALIFY tone_rank <= 10
