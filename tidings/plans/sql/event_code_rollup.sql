WITH totals AS (
    SELECT root, base, code, grouping(root, base, code) AS rolled_up, count(*) AS event_count, sum(nummentions)::BIGINT AS mention_sum
    FROM (
        SELECT coalesce(eventrootcode, '') AS root, coalesce(eventbasecode, '') AS base, coalesce(eventcode, '') AS code, nummentions
        FROM world_events
    )
    GROUP BY ROLLUP (root, base, code)
)
SELECT
    CASE rolled_up WHEN 0 THEN 'code' WHEN 1 THEN 'base' WHEN 3 THEN 'root' ELSE 'total' END AS code_level,
    root AS eventrootcode, base AS eventbasecode, code AS eventcode, code_label, event_count, mention_sum
FROM totals LEFT JOIN event_codes ON event_codes.eventcode = coalesce(code, base, root)
