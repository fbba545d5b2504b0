WITH stored AS (
    SELECT sensor_id, min(equipment_id) AS machine, count(*) AS machines
    FROM {{assignments}}
    GROUP BY sensor_id
), steps AS (
    SELECT sensor_id, moved_at, equipment_id, row_number() OVER in_order = 1 AS is_first,
           is_first AND coalesce(machines > 1, false) AS was_shared,
           CASE WHEN NOT is_first THEN lag(equipment_id) OVER in_order
                WHEN machines = 1 THEN machine END AS previous_equipment_id
    FROM {{valid_moves}} LEFT JOIN stored USING (sensor_id)
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY moved_at)
), changes AS (
    SELECT *, greatest(moved_at - INTERVAL 14 DAYS, lag(moved_at) OVER in_order) AS opens,
           least(moved_at + INTERVAL 14 DAYS, lead(moved_at) OVER in_order) AS closes
    FROM steps
    WHERE was_shared OR equipment_id IS DISTINCT FROM previous_equipment_id
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY moved_at)
), logged AS (
    SELECT min(log_date)::DATE::TIMESTAMP AS since, (max(log_date)::DATE + 1)::TIMESTAMP AS till
    FROM failures
    WHERE log_date BETWEEN '2010-01-01' AND loaded_at
)
SELECT sensor_id, moved_at, previous_equipment_id, equipment_id,
       count(*) FILTER (log_date >= opens AND log_date < moved_at) AS failures_before,
       count(*) FILTER (log_date >= moved_at AND log_date < closes) AS failures_after,
       if(since IS NULL, 0, greatest(0, epoch(least(moved_at, till) - greatest(opens, since))))
           / 3600 AS hours_before,
       if(since IS NULL, 0, greatest(0, epoch(least(closes, till) - greatest(moved_at, since))))
           / 3600 AS hours_after
FROM changes CROSS JOIN logged LEFT JOIN failures USING (sensor_id)
GROUP BY ALL
