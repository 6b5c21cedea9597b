WITH RECURSIVE links AS (
    SELECT a.employee_id AS one, b.employee_id AS other
    FROM employees a JOIN employees b
      ON (a.worker_key = b.worker_key AND trim(a.worker_key, ' ') <> '')
      OR (lower(trim(a.email, ' ')) = lower(trim(b.email, ' ')) AND trim(a.email, ' ') <> '')
), reach AS (
    SELECT employee_id, employee_id AS reached FROM employees WHERE employee_id IS NOT NULL
    UNION
    SELECT employee_id, other FROM reach JOIN links ON one = reached
)
SELECT employee_id, min(reached) AS person_id, count(reached) AS person_ids,
       count(*) FILTER (reached IN (SELECT employee_id FROM employees WHERE NOT terminated))
           AS active_ids
FROM reach
GROUP BY employee_id
