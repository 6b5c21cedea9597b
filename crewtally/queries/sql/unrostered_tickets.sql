SELECT service_id, worker_id, branch, opened_at,
       CASE WHEN worker_id IS NULL THEN 'no_worker'
            WHEN opened_at IS NULL THEN 'no_opening'
            WHEN EXISTS (FROM shifts r
                         WHERE r.worker_id = t.worker_id AND shift_date = opened_at::DATE - 1
                           AND start_s > end_s AND epoch(opened_at::TIME) < end_s)
                THEN 'night_spillover'
            ELSE 'no_roster' END AS reason,
       if(service_group IN (1, 2), if(service_group = 2 AND service_type = 85, 0.5, 1), 0)::DOUBLE
           AS lost_points
FROM services t
WHERE status IN (3, 4, 5)
  AND NOT EXISTS (FROM shifts r WHERE r.worker_id = t.worker_id AND shift_date = opened_at::DATE)
