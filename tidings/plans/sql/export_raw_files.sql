WITH exported AS (
    SELECT *, $event_date AS event_date, $last_filled_position AS last_filled
    FROM world_events
    WHERE NOT regexp_matches(concat($text_columns), '[\t\r\n]')
)
SELECT
    CASE
        WHEN event_date IS NULL THEN 'undated'
        WHEN year(event_date) <= 2005 THEN strftime(event_date, '%Y')
        ELSE strftime(event_date, '%Y%m')
    END AS period,
    $columns_up_to_last_filled
FROM exported
