-- needs: trips
WITH judged AS (
    SELECT *, NOT EXISTS (
        FROM shifts r
        WHERE r.worker_id = t.worker_id AND day_type = 'Trabalho'
          AND started_at >= shift_date + to_seconds(start_s)
          AND started_at < shift_date + to_seconds(end_s + if(start_s > end_s, 86400, 0))
    ) AS off_duty
    FROM trips t
)
SELECT worker_id, trip_date, count(*) AS trips, count(*) FILTER (off_duty) AS off_shift,
       count(*) FILTER (off_duty AND speed >= 96) AS off_shift_speeding
FROM judged
GROUP BY ALL
HAVING off_shift > 0
