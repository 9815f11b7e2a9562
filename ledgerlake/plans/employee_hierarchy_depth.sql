-- Fewest links from a root to each reachable id, and the smallest root at that distance.
WITH RECURSIVE walk(employee_id, depth, root_id) AS (
    SELECT employee_id, 0, employee_id FROM staff WHERE manager_id IS NULL
    UNION
    SELECT s.employee_id, w.depth + 1, w.root_id
    FROM staff s JOIN walk w ON s.manager_id = w.employee_id
    WHERE w.depth < (SELECT COUNT(*) FROM staff)
)
SELECT employee_id, CAST(min(depth) AS INTEGER) AS depth,
    arg_min(root_id, depth * 1000000000000 + root_id) AS root_id
FROM walk GROUP BY employee_id
