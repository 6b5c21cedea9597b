-- needs: notification_events
WITH tried AS (
    SELECT employee_id, worker_id,
           (SELECT min(attempt) FROM gateway_replies r
            WHERE r.employee_id = e.employee_id AND attempt BETWEEN 1 AND 3
              AND http_status IN (200, 201)) AS accepted_at
    FROM notification_events e
)
SELECT t.employee_id, worker_id, accepted_at IS NOT NULL AS ok,
       coalesce(accepted_at, 3) AS attempts, http_status AS last_status,
       if(ok, NULL, left(body, 200)) AS last_error, [0, 2, 6][attempts] AS wait_s
FROM tried t
LEFT JOIN gateway_replies r ON r.employee_id = t.employee_id AND attempt = coalesce(accepted_at, 3)
