SELECT equipment_id, min(log_day) AS first_day, max(log_day) AS last_day,
       count(DISTINCT log_day)::INT AS n_days, count(*) AS failures
FROM (
    SELECT *,
        log_day - dense_rank() OVER (PARTITION BY equipment_id ORDER BY log_day)::INT AS streak
    FROM {{machine_failures}}
    WHERE log_day IS NOT NULL
)
GROUP BY equipment_id, streak
HAVING n_days >= 3
