WITH events AS (SELECT $flat_columns FROM (SELECT *, $fields FROM (SELECT DISTINCT line FROM daily_lines)))
SELECT eventid, eventday, actor1code, actor2code, eventcode, nummentions, avgtone, sourceurl FROM events
