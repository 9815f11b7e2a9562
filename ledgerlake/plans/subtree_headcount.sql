-- Distinct reachable ids below each reachable id (transitive closure), and direct reports.
WITH RECURSIVE reached(employee_id) AS (
    SELECT employee_id FROM staff WHERE manager_id IS NULL
    UNION
    SELECT s.employee_id FROM staff s JOIN reached r ON s.manager_id = r.employee_id
), edges AS (
    SELECT DISTINCT manager_id AS p, employee_id AS c FROM staff
    WHERE manager_id IN (SELECT employee_id FROM reached)
), closure(a, d) AS (
    SELECT p, c FROM edges
    UNION
    SELECT cl.a, e.c FROM closure cl JOIN edges e ON e.p = cl.d
), ids AS (SELECT DISTINCT employee_id FROM reached)
SELECT i.employee_id,
    (SELECT COUNT(DISTINCT c) FROM edges WHERE p = i.employee_id AND c <> i.employee_id) AS direct_reports,
    (SELECT COUNT(DISTINCT d) FROM closure WHERE a = i.employee_id AND d <> i.employee_id) AS headcount
FROM ids i
