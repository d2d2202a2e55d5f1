WITH active AS (
    SELECT DISTINCT eventyear, actor
    FROM (SELECT eventyear, unnest([actor1name, actor2name]) AS actor FROM world_events)
    WHERE eventyear IS NOT NULL AND actor != ''
),
yearly AS (
    SELECT
        eventyear,
        count(*) AS active_count,
        count(*) FILTER (NOT EXISTS (FROM active other WHERE other.actor = this.actor AND other.eventyear < this.eventyear)) AS new_count,
        count(*) FILTER (EXISTS (FROM active other WHERE other.actor = this.actor AND other.eventyear = this.eventyear - 1)) AS continuing_count
    FROM active this
    GROUP BY eventyear
)
SELECT
    this.*,
    this.active_count - this.new_count - this.continuing_count AS returning_count,
    coalesce(earlier.active_count, 0) - this.continuing_count AS gone_count
FROM yearly this LEFT JOIN yearly earlier ON earlier.eventyear = this.eventyear - 1
