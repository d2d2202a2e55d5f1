WITH hosted AS (
    SELECT *, regexp_extract(
        translate(sourceurl, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^https?://(www\.)?([^/:?#]*)', 2
    ) AS host
    FROM world_events
)
SELECT
    host,
    count(*) AS event_count,
    count(DISTINCT sourceurl) AS article_count,
    avg($tone) AS mean_tone,
    (SELECT min(nullif(fields[3], '')) FROM (SELECT $fields FROM outlet_lines) WHERE fields[2] = host) AS outlet_country
FROM hosted
WHERE host != ''
GROUP BY host
