-- needs: clock_flags, activity_flags
WITH workdays AS (
    SELECT worker_id, shift_date, count(*) FILTER (start_s > end_s) > 0 AS night,
           max(if(login_status = 'Atrasado', 1, 0)) AS status_late,
           max(if(logout_status = 'Antecipado', 1, 0)) AS status_early
    FROM shifts WHERE day_type = 'Trabalho'
    GROUP BY ALL
), judged AS (
    FROM workdays
    JOIN clock_flags USING (worker_id, shift_date)
    LEFT JOIN activity_flags USING (worker_id, shift_date)
)
SELECT 'late' AS incident, night, status_late AS by_status, clock_late AS by_clock,
       activity_late AS by_activity, count(*) AS workdays
FROM judged GROUP BY ALL
UNION ALL
SELECT 'early', night, status_early, clock_early, activity_early, count(*) FROM judged GROUP BY ALL
