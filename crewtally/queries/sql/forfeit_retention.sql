-- needs: eligible_bonus, attendance_incidents, fortnights
WITH earners AS (
    SELECT DISTINCT worker_id, b.fortnight, later.fortnight AS next_fortnight
    FROM eligible_bonus b
    JOIN fortnights own ON own.day = business_date
    JOIN fortnights later ON later.day = own.last_day + 1
    WHERE gross_bonus > 0
), judged AS (
    SELECT fortnight,
           (SELECT CASE WHEN bool_or(absent) THEN 'Falta' WHEN bool_or(late) THEN 'Atraso' ELSE 'none' END
            FROM attendance_incidents i
            WHERE i.worker_id = e.worker_id AND i.fortnight = e.fortnight) AS kind,
           EXISTS (FROM shifts r JOIN fortnights f ON f.day = shift_date
                   WHERE r.worker_id = e.worker_id AND f.fortnight = next_fortnight
                     AND day_type = 'Trabalho') AS stayed,
           EXISTS (FROM attendance_incidents i
                   WHERE i.worker_id = e.worker_id AND i.fortnight = next_fortnight) AS offended
    FROM earners e
)
SELECT fortnight, kind, count(*) AS workers, count(*) FILTER (stayed) AS retained,
       count(*) FILTER (offended) AS with_incident, retained / workers AS retention_rate
FROM judged
GROUP BY fortnight, kind
