-- needs: fortnights
SELECT worker_id, fortnight, count(DISTINCT day) AS workdays,
       count(DISTINCT day) FILTER (login_status = 'Falta') AS absent_days,
       count(DISTINCT day) FILTER (login_status = 'Atrasado' OR logout_status = 'Antecipado')
           AS late_days,
       CASE WHEN absent_days > 0 THEN 'Falta' WHEN late_days > 0 THEN 'Atraso' ELSE 'clear' END
           AS standing
FROM shifts JOIN fortnights ON day = shift_date
WHERE day_type = 'Trabalho' AND worker_id IS NOT NULL
GROUP BY worker_id, fortnight
