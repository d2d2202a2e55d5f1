WITH nulls AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM world_events) ON COLUMNS(*) INTO NAME column_name VALUE null_count),
empties AS (
    UNPIVOT (SELECT count(CASE WHEN COLUMNS(*)::VARCHAR = '' THEN 1 END) FROM world_events)
    ON COLUMNS(*) INTO NAME column_name VALUE empty_count
),
distincts AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM world_events) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count
)
SELECT * FROM nulls JOIN empties USING (column_name) JOIN distincts USING (column_name)
