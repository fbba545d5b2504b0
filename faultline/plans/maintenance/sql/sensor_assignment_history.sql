WITH starts AS (
    FROM {{valid_moves}}
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY moved_at)
    QUALIFY row_number() OVER in_order = 1
         OR equipment_id IS DISTINCT FROM lag(equipment_id) OVER in_order
)
SELECT sensor_id, moved_at AS valid_from,
       lead(moved_at) OVER (PARTITION BY sensor_id ORDER BY moved_at) AS valid_to, equipment_id
FROM starts
QUALIFY equipment_id IS NOT NULL
