WITH pairs AS {{assignments}},
couples AS (
    SELECT DISTINCT a.equipment_id AS leader_id, b.equipment_id AS follower_id
    FROM pairs a JOIN pairs b USING (sensor_id)
    WHERE a.equipment_id <> b.equipment_id
), times AS (
    SELECT DISTINCT equipment_id, log_date
    FROM failures
    JOIN (FROM pairs QUALIFY count(*) OVER (PARTITION BY sensor_id) = 1) USING (sensor_id)
    WHERE log_date IS NOT NULL
)
SELECT leader_id, follower_id, count(DISTINCT l.log_date) AS leader_times,
       count(DISTINCT l.log_date) FILTER (f.log_date IS NOT NULL) AS followed,
       followed / nullif(leader_times, 0) AS follow_rate
FROM couples
LEFT JOIN times l ON l.equipment_id = leader_id
LEFT JOIN times f ON f.equipment_id = follower_id AND f.log_date > l.log_date
                 AND f.log_date <= l.log_date + INTERVAL 10 MINUTE
GROUP BY leader_id, follower_id
