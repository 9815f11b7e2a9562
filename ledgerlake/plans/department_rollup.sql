-- Per department: names by employee id, headcount, salary total.
WITH fields AS (
    SELECT employee_id, employee_name,
        CASE WHEN json_valid(employee_details) AND json_type(employee_details, '$.department') = 'VARCHAR'
             THEN json_extract_string(employee_details, '$.department') END AS department,
        CASE WHEN json_valid(employee_details)
              AND json_type(employee_details, '$.salary') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(ROUND(TRY_CAST(json_extract_string(employee_details, '$.salary') AS DECIMAL(38,6))) AS DECIMAL(38,0))
        END AS salary
    FROM staff
)
SELECT department,
    COALESCE(string_agg(employee_name, ', ' ORDER BY employee_id, employee_name), '') AS employee_names,
    COUNT(*) AS employee_count, CAST(SUM(salary) AS DECIMAL(38,0)) AS salary_total
FROM fields GROUP BY department
