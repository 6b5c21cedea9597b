-- needs: fortnights
SELECT worker_id, shift_date, fortnight,
       count(*) FILTER (login_status = 'Falta') > 0 AS absent,
       count(*) FILTER (login_status = 'Atrasado' OR logout_status = 'Antecipado') > 0 AS late
FROM shifts JOIN fortnights ON day = shift_date
WHERE day_type = 'Trabalho' AND worker_id IS NOT NULL
GROUP BY worker_id, shift_date, fortnight
HAVING absent OR late
