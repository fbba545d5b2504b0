WITH deciding AS (
    FROM {{valid_moves}} QUALIFY moved_at = max(moved_at) OVER (PARTITION BY sensor_id)
)
SELECT * FROM deciding WHERE equipment_id IS NOT NULL
UNION ALL
SELECT sensor_id, equipment_id, NULL, NULL FROM {{assignments}} ANTI JOIN deciding USING (sensor_id)
