-- Department (JSON string only) and salary (number or numeric string, rounded) per row.
SELECT employee_id, manager_id, employee_name,
    CASE WHEN json_valid(employee_details) AND json_type(employee_details, '$.department') = 'VARCHAR'
         THEN json_extract_string(employee_details, '$.department') END AS department,
    CASE WHEN json_valid(employee_details)
          AND json_type(employee_details, '$.salary') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(ROUND(TRY_CAST(json_extract_string(employee_details, '$.salary') AS DECIMAL(38,6))) AS DECIMAL(38,0))
    END AS salary,
    CASE WHEN employee_details IS NOT NULL THEN json_valid(employee_details) END AS valid_json
FROM staff
