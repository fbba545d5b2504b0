WITH usable AS (
    SELECT log_date, sensor_id, if(isfinite(temperature), temperature, NULL) AS t,
           if(isfinite(vibration), vibration, NULL) AS v
    FROM failures
), sourced AS (
    SELECT *, sensor_id IS NOT NULL AND log_date IS NOT NULL AS known,
        (max({seen: log_date, t: t}) FILTER (known AND t IS NOT NULL) OVER last_day).t AS latest_t,
        (max({seen: log_date, v: v}) FILTER (known AND v IS NOT NULL) OVER last_day).v AS latest_v
    FROM usable
    WINDOW last_day AS (PARTITION BY sensor_id ORDER BY log_date RANGE INTERVAL 24 HOUR PRECEDING)
)
SELECT log_date, sensor_id, coalesce(t, latest_t) AS temperature,
       coalesce(v, latest_v) AS vibration,
       t IS NULL AND latest_t IS NOT NULL AS temperature_filled,
       v IS NULL AND latest_v IS NOT NULL AS vibration_filled
FROM sourced
