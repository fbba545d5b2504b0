SELECT *, failures / sum(failures) OVER (PARTITION BY year_month) AS share
FROM (
    SELECT year_month,
        if(isfinite(temperature), least(50, greatest(-50, floor(temperature / 10))), NULL)::INT
            AS temperature_bin,
        if(isfinite(vibration), least(50, greatest(-50, floor(vibration / 2))), NULL)::INT
            AS vibration_bin,
        count(*) AS failures
    FROM {{dated_failures}}
    GROUP BY ALL
)
