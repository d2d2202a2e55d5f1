WITH sources AS (SELECT *, unnest(list_distinct([actor1.type1code, actor1.type2code, actor1.type3code])) AS source_role FROM nested_events),
pairings AS (SELECT *, unnest(list_distinct([actor2.type1code, actor2.type2code, actor2.type3code])) AS target_role FROM sources)
SELECT source_role, target_role, count(*) AS event_count, count(*) FILTER (quadclass IN (3, 4)) AS conflict_count, avg($tone) AS mean_tone
FROM pairings
WHERE source_role != '' AND target_role != ''
GROUP BY source_role, target_role
