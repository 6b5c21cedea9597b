WITH days AS (
    SELECT worker_id, shift_date, min(branch) AS branch
    FROM shifts
    WHERE worker_id IS NOT NULL AND shift_date IS NOT NULL AND shifts.branch IS NOT NULL
    GROUP BY ALL
), ends AS (
    SELECT *, (SELECT min(shift_date) - 1 FROM days later
               WHERE later.worker_id = d.worker_id AND later.shift_date > d.shift_date
                 AND later.branch <> d.branch) AS valid_to
    FROM days d
)
SELECT worker_id, min(shift_date) AS valid_from, valid_to, branch, count(*) AS roster_days
FROM ends
GROUP BY ALL
