-- needs: eligible_employees, trips
WITH staff AS (
    SELECT employee_id, worker_key, list(status) AS statuses
    FROM eligible_employees LEFT JOIN submissions USING (employee_id)
    WHERE employee_id IS NOT NULL
    GROUP BY ALL
)
SELECT employee_id, worker_id,
       CASE WHEN list_contains(statuses, 'pending') THEN 'pending'
            WHEN list_count(statuses) > 0 THEN 'refused' ELSE 'not_sent' END AS document_state,
       count(*) AS trips, max(started_at) AS last_trip_at
FROM staff JOIN trips ON worker_key = worker_id::VARCHAR
WHERE NOT list_contains(statuses, 'approved')
GROUP BY ALL
