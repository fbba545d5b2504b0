WITH spells AS (
    SELECT group_name, lead(log_day) OVER (PARTITION BY equipment_id ORDER BY log_day) AS next_day,
           (coalesce(next_day, (SELECT max(log_date)::DATE FROM failures)) - log_day)::INT AS n_days
    FROM (SELECT DISTINCT equipment_id, log_day FROM {{machine_failures}})
    JOIN {{listed_machines}} USING (equipment_id)
    WHERE log_day >= '2010-01-01' AND group_name IS NOT NULL
), lengths AS (
    SELECT group_name, n_days,
           (SELECT count(*) FROM spells r
            WHERE r.group_name = s.group_name AND r.n_days >= s.n_days) AS at_risk,
           count(*) AS events
    FROM spells s
    WHERE next_day IS NOT NULL
    GROUP BY group_name, n_days
)
SELECT *, product(1 - events / at_risk) OVER (PARTITION BY group_name ORDER BY n_days) AS survival
FROM lengths
