SELECT equipment_id, count(gap) AS gaps, avg(gap) AS mean_gap, median(gap) AS median_gap,
       max(gap) AS max_gap
FROM (
    SELECT equipment_id, (t - lag(t) OVER (PARTITION BY equipment_id ORDER BY t)) / 1e6 AS gap
    FROM (
        SELECT DISTINCT equipment_id, epoch_us(log_date) AS t
        FROM {{machine_failures}}
        WHERE log_date >= '2010-01-01'
    )
)
GROUP BY equipment_id
