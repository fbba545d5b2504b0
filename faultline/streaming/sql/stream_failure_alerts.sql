WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT DISTINCT equipment_id, log_date,
           count(*) OVER (PARTITION BY equipment_id ORDER BY epoch_us(log_date)
                          RANGE 3599999999 PRECEDING) AS recent
    FROM {{machine_failures}}
    WHERE loaded_at BETWEEN log_date AND log_date + INTERVAL 48 HOUR
    QUALIFY recent >= 10
), alerts(equipment_id, alert_at, failures) AS (
    SELECT equipment_id, min(log_date), arg_min(recent, log_date) FROM candidates GROUP BY 1
    UNION ALL
    SELECT equipment_id, min(log_date), arg_min(recent, log_date)
    FROM alerts JOIN candidates USING (equipment_id)
    WHERE log_date >= alert_at + INTERVAL 6 HOUR
    GROUP BY 1
)
FROM alerts
