WITH chosen AS (SELECT * FROM event_lines WHERE left(file_name, 4) IN (SELECT range::VARCHAR FROM range(1979, 2006))),
events AS (SELECT $flat_columns FROM (SELECT *, $fields FROM chosen))
SELECT
    row_number() OVER (ORDER BY avgtone DESC, eventid, actor2code, actor2name, actor2countrycode)::INTEGER AS tone_rank,
    actor2code, actor2name, actor2countrycode, avgtone
FROM events
WHERE isfinite(avgtone)
QUALIFY tone_rank <= 10
