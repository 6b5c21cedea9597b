WITH counts AS (
    SELECT branch, shift_date,
           (SELECT max(planned_staff) FROM branch_plan p WHERE p.branch = r.branch) AS planned,
           count(DISTINCT worker_id) AS rostered,
           count(DISTINCT worker_id) FILTER (day_type = 'Trabalho') AS scheduled,
           scheduled - count(DISTINCT worker_id) FILTER (day_type = 'Trabalho' AND login_status = 'Falta')
               AS present
    FROM shifts r
    WHERE branch IS NOT NULL AND shift_date IS NOT NULL
    GROUP BY branch, shift_date
)
SELECT *, if(planned IS NULL, NULL, greatest(planned - present, 0)) AS shortfall,
       (rostered >= 4) <> coalesce(planned >= 4, false) AS tests_disagree
FROM counts
