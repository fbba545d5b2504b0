WITH periods AS (
    SELECT *, lead(moved_at, 1, 'infinity') OVER (PARTITION BY sensor_id ORDER BY moved_at) AS ends
    FROM {{valid_moves}}
), located AS (
    SELECT year_month, f.sensor_id, move_id, equipment_id
    FROM {{dated_failures}} f
    LEFT JOIN periods p ON p.sensor_id = f.sensor_id AND log_date >= moved_at AND log_date < ends
    WHERE log_date IS NOT NULL
)
SELECT year_month, equipment_id, count(*) AS failures, count(move_id) AS decided_by_move
FROM (
    SELECT year_month, equipment_id, move_id FROM located WHERE move_id IS NOT NULL
    UNION ALL
    SELECT year_month, a.equipment_id, NULL
    FROM located LEFT JOIN {{assignments}} a USING (sensor_id)
    WHERE move_id IS NULL
)
GROUP BY ALL
