SELECT equipment_id, (year(started_at) * 100 + month(started_at))::INT AS year_month,
       count(*) AS incidents, count(*) FILTER (sensors > 1) AS multi_sensor_incidents,
       sum(failures)::BIGINT AS failures, avg(epoch(ended_at - started_at) / 60) AS mean_minutes,
       max(epoch(ended_at - started_at) / 60) AS max_minutes
FROM {{failure_incidents}}
GROUP BY ALL
