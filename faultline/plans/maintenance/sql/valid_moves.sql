-- The move that counts for each sensor and time.
SELECT sensor_id, equipment_id, move_id, moved_at
FROM sensor_moves
WHERE sensor_id IS NOT NULL AND moved_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, moved_at ORDER BY move_id DESC) = 1
