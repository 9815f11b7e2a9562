-- String fields of the details JSON; NULL unless the value is a JSON string.
SELECT sale_id,
    CASE WHEN sale_details IS NOT NULL THEN json_valid(sale_details) END AS valid_json,
    CASE WHEN json_valid(sale_details) AND json_type(sale_details, '$.color') = 'VARCHAR'
         THEN json_extract_string(sale_details, '$.color') END AS color,
    CASE WHEN json_valid(sale_details) AND json_type(sale_details, '$.warranty') = 'VARCHAR'
         THEN json_extract_string(sale_details, '$.warranty') END AS warranty,
    CASE WHEN json_valid(sale_details) AND json_type(sale_details, '$.size') = 'VARCHAR'
         THEN json_extract_string(sale_details, '$.size') END AS size,
    CASE WHEN json_valid(sale_details) AND json_type(sale_details, '$.material') = 'VARCHAR'
         THEN json_extract_string(sale_details, '$.material') END AS material
FROM shop_sales
