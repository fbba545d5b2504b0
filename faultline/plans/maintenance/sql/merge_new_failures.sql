WITH incoming AS {{clean_log}},
tagged AS (
    SELECT log_date, 'stored' AS tag FROM failures
    UNION ALL
    SELECT log_date, 'incoming' FROM incoming
    UNION ALL
    SELECT log_date, 'inserted' FROM (
        FROM incoming
        EXCEPT
        SELECT log_date, sensor_id, temperature, vibration FROM {{dedupe_failures}}
    )
)
SELECT (year(log_date) * 100 + month(log_date))::INT AS year_month,
       count(*) FILTER (tag = 'stored') AS stored_rows,
       count(*) FILTER (tag = 'incoming') AS incoming_rows,
       count(*) FILTER (tag = 'inserted') AS inserted_rows,
       stored_rows + inserted_rows AS final_rows
FROM tagged
GROUP BY year_month
