WITH incoming AS (
    SELECT *
    FROM {{read_equipment_list}}
    WHERE equipment_id IS NOT NULL
      AND greatest(length(equipment_id), length(code), length(group_name)) <= 100
    QUALIFY row_number() OVER (PARTITION BY equipment_id
                               ORDER BY file_id DESC, code NULLS LAST, group_name NULLS LAST) = 1
), known AS (
    SELECT *
    FROM equipment
    WHERE equipment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY equipment_id
                               ORDER BY code NULLS LAST, group_name NULLS LAST) = 1
)
SELECT equipment_id, i.code, i.group_name,
    CASE WHEN k.equipment_id IS NULL THEN 'inserted'
         WHEN i.code IS DISTINCT FROM k.code OR i.group_name IS DISTINCT FROM k.group_name
         THEN 'updated' ELSE 'unchanged' END AS outcome
FROM incoming i LEFT JOIN known k USING (equipment_id)
UNION ALL
SELECT *, 'kept' FROM known ANTI JOIN incoming USING (equipment_id)
