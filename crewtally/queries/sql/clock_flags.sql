SELECT worker_id, shift_date,
       max(if(login_s - start_s >= 960, 1, 0)) AS clock_late,
       max(if(end_s - logout_s >= 960, 1, 0)) AS clock_early
FROM shifts
WHERE worker_id IS NOT NULL AND shift_date IS NOT NULL
GROUP BY ALL
