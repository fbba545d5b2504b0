WITH counts AS (
    SELECT equipment_id, date_trunc('month', log_date) AS start, count(*) AS n
    FROM {{machine_failures}}
    GROUP BY ALL
), grid AS (
    SELECT equipment_id, unnest((
        SELECT list(DISTINCT date_trunc('month', log_date)) FROM failures WHERE log_date IS NOT NULL
    )) AS start
    FROM (SELECT DISTINCT equipment_id FROM equipment_sensors WHERE equipment_id IS NOT NULL)
)
SELECT g.equipment_id, (year(g.start) * 100 + month(g.start))::INT AS year_month,
       coalesce(c.n, 0) AS failures, coalesce(p.n, 0) AS previous_failures,
       100 * (coalesce(c.n, 0) - p.n) / p.n AS change_pct
FROM grid g
LEFT JOIN counts c ON c.equipment_id = g.equipment_id AND c.start = g.start
LEFT JOIN counts p ON p.equipment_id = g.equipment_id AND p.start = g.start - INTERVAL 1 MONTH
