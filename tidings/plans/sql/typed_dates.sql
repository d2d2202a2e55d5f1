SELECT
    eventid,
    $event_date AS event_date,
    $added_date AS added_date,
    coalesce(strftime(event_date, '%Y%m')::BIGINT = monthyear AND year(event_date) = eventyear, false) AS calendar_agrees
FROM world_events
