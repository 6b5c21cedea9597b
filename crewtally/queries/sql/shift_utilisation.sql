-- Time is cut wherever a period or a ticket begins or ends, and each piece is judged alone.
WITH periods AS (
    SELECT worker_id, shift_date, epoch(shift_date)::BIGINT + start_s AS a,
           epoch(shift_date)::BIGINT + end_s + if(start_s > end_s, 86400, 0) AS b
    FROM shifts WHERE day_type = 'Trabalho' AND worker_id IS NOT NULL AND a < b
), tickets AS (
    SELECT worker_id, epoch(date_trunc('second', dispatched_at))::BIGINT AS a,
           epoch(date_trunc('second', completed_at))::BIGINT AS b
    FROM services WHERE a < b
), cuts AS (
    SELECT DISTINCT p.worker_id, shift_date, unnest([p.a, p.b, t.a, t.b]) AS cut
    FROM periods p LEFT JOIN tickets t ON t.worker_id = p.worker_id AND t.a < p.b AND p.a < t.b
), pieces AS (
    SELECT *, lead(cut) OVER (PARTITION BY worker_id, shift_date ORDER BY cut) - cut AS seconds,
           EXISTS (FROM periods p WHERE p.worker_id = c.worker_id AND p.shift_date = c.shift_date
                   AND a <= cut AND cut < b) AS on_duty,
           EXISTS (FROM tickets t WHERE t.worker_id = c.worker_id AND a <= cut AND cut < b) AS busy
    FROM cuts c
), numbered AS (
    SELECT *, count_if(busy OR NOT on_duty) OVER (PARTITION BY worker_id, shift_date ORDER BY cut)
        AS run
    FROM pieces
), runs AS (
    SELECT worker_id, shift_date, sum(seconds) AS duty, sum(if(busy, 0, seconds)) AS idle
    FROM numbered WHERE on_duty GROUP BY worker_id, shift_date, run
)
SELECT worker_id, shift_date, sum(duty)::BIGINT AS duty_s, sum(duty - idle)::BIGINT AS busy_s,
       busy_s / duty_s AS utilisation, max(idle)::BIGINT AS longest_idle_s
FROM runs GROUP BY worker_id, shift_date
