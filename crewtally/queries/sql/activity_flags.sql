SELECT r.worker_id, shift_date,
       if(min(opened_at) > shift_date + to_seconds(min(start_s)), 1, 0) AS activity_late,
       if(max(completed_at) < shift_date + to_seconds(max(end_s)), 1, 0) AS activity_early
FROM shifts r
JOIN services t ON t.worker_id = r.worker_id AND t.completed_at::DATE = r.shift_date
GROUP BY r.worker_id, shift_date
