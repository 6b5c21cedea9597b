-- needs: eligible_employees
SELECT employee_id, worker_key, worker_id, max(last_date) AS last_shift_date
FROM eligible_employees
JOIN (SELECT worker_id, max(shift_date) AS last_date FROM shifts GROUP BY ALL)
  ON regexp_full_match(worker_key, ' *0*' || worker_id || '(\.0+)? *')
WHERE worker_key <> worker_id::VARCHAR
GROUP BY ALL
