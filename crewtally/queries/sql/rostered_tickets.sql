-- Each countable ticket with each roster row of its opening date.
WITH pairs AS (
    SELECT t.* RENAME (branch AS served_branch), r.branch, r.worker_name,
           if(r.start_s > r.end_s, 'Noturno', 'Diurno') AS shift_kind,
           r.shift_date::TIMESTAMP AS midnight,
           coalesce(t.completed_at, midnight) AS finish,
           if(service_group IN (1, 2), if(service_group = 2 AND service_type = 85, 0.5, 1), 0)::DOUBLE
               AS points
    FROM services t
    JOIN shifts r ON r.worker_id = t.worker_id AND r.shift_date = t.opened_at::DATE
    WHERE t.status IN (3, 4, 5)
)
SELECT *, finish::DATE - if(shift_kind = 'Noturno' AND hour(finish) < 10, 1, 0) AS business_date,
       if(service_group = 2 AND status = 3, points, 0) AS recovery_points
FROM pairs
