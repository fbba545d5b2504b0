WITH waits AS (
    SELECT *, unnest([0, 1, 3, 7, 14, 30]) AS days_waited, last_day(log_day) AS month_end,
           (SELECT max(loaded_at)::DATE FROM failures) AS today
    FROM {{dated_failures}}
    WHERE log_date IS NOT NULL
)
SELECT year_month, days_waited,
       CASE WHEN today > month_end + days_waited
            THEN count(*) FILTER (loaded_at::DATE <= month_end + days_waited) END AS known_failures,
       count(*) AS stored_failures, known_failures / stored_failures AS known_share,
       today <= month_end + 30 AS is_open
FROM waits
GROUP BY year_month, days_waited, month_end, today
