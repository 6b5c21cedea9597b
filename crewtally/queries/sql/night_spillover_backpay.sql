-- needs: worker_day_bonus
WITH mornings AS (
    SELECT * REPLACE (r.shift_date + 1 AS shift_date) FROM shifts r
    WHERE start_s > end_s AND NOT EXISTS (
        FROM shifts n WHERE n.worker_id = r.worker_id AND n.shift_date = r.shift_date + 1
    )
    QUALIFY row_number() OVER (
        PARTITION BY worker_id, r.shift_date ORDER BY end_s DESC, branch, worker_name
    ) = 1
), extended_shifts AS (
    FROM shifts UNION ALL FROM mornings
), covered_services AS (
    FROM services t
    WHERE EXISTS (FROM shifts r WHERE r.worker_id = t.worker_id AND shift_date = opened_at::DATE)
       OR EXISTS (FROM mornings r WHERE r.worker_id = t.worker_id AND shift_date = opened_at::DATE
                  AND epoch(opened_at::TIME) < end_s)
), due AS (
    WITH services AS (FROM covered_services),
         shifts AS (FROM extended_shifts),
         rostered_tickets AS ($rostered_tickets),
         worker_day_totals AS ($worker_day_totals),
         priced_days AS ($priced_days)
    SELECT worker_id, business_date, sum(points) AS due_points, sum(gross_bonus) AS due_bonus
    FROM priced_days GROUP BY ALL
), paid AS (
    SELECT worker_id, business_date, sum(points) AS points, sum(gross_bonus) AS bonus
    FROM worker_day_bonus GROUP BY ALL
)
SELECT worker_id, business_date, coalesce(points, 0) AS paid_points,
       coalesce(bonus, 0) AS paid_bonus, due_points, due_bonus, due_bonus - paid_bonus AS owed
FROM due LEFT JOIN paid USING (worker_id, business_date)
WHERE owed <> 0
