WITH runs AS (SELECT * FROM (VALUES (1), (2)) AS runs(run_number)),
sound AS (
    SELECT * FROM (SELECT file_name, line_id, fields, $flat_columns FROM (SELECT *, $fields FROM daily_lines))
    WHERE len(fields) IN (57, 58) AND ($has_bad_number) IS NOT TRUE AND eventid IS NOT NULL AND $event_date IS NOT NULL
),
winners AS (
    SELECT * FROM runs, sound
    WHERE run_number = 2 OR file_name < '20140215'
    QUALIFY row_number() OVER (PARTITION BY run_number, eventid ORDER BY file_name DESC, line_id DESC) = 1
),
events AS (
    SELECT run_number, eventyear, actiongeo_countrycode, nummentions, avgtone
    FROM (SELECT * FROM runs, world_events) ANTI JOIN winners USING (run_number, eventid)
    UNION ALL
    SELECT run_number, eventyear, actiongeo_countrycode, nummentions, avgtone FROM winners
)
SELECT
    run_number,
    eventyear,
    actiongeo_countrycode,
    count(*) AS event_count,
    sum(nummentions)::BIGINT AS mention_sum,
    avg($tone) AS mean_tone
FROM events
GROUP BY ALL
