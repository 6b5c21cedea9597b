-- The penalty ledger worked out from scratch for every possible report date, on both bases.
-- needs: eligible_bonus, attendance_incidents, fortnights
WITH bonuses AS (
    SELECT f.day AS report_date, worker_id, fortnight,
           list(net_bonus ORDER BY net_bonus DESC) AS net,
           list(gross_bonus ORDER BY gross_bonus DESC) AS gross
    FROM eligible_bonus JOIN fortnights f USING (fortnight)
    WHERE business_date <= f.day
    GROUP BY ALL
    HAVING max(gross_bonus) > 0
), incidents AS (
    SELECT f.day AS report_date, i.*,
           bool_or(absent) OVER (PARTITION BY f.day, worker_id) AS ever_absent
    FROM attendance_incidents i JOIN fortnights f USING (fortnight)
    WHERE shift_date <= f.day
), absences AS (
    SELECT report_date, worker_id, string_agg(shift_date::VARCHAR, ',' ORDER BY shift_date) AS days
    FROM incidents WHERE absent
    GROUP BY ALL
), late_days AS (
    SELECT report_date, worker_id, shift_date,
           row_number() OVER (PARTITION BY report_date, worker_id ORDER BY shift_date) AS turn
    FROM incidents WHERE late AND NOT ever_absent
)
SELECT report_date, worker_id, fortnight, 'Falta' AS kind, list_sum(net) AS amount_lost,
       list_sum(gross) AS amount_lost_gross, days, NULL::VARCHAR AS day
FROM bonuses JOIN absences USING (report_date, worker_id)
UNION ALL
SELECT report_date, worker_id, fortnight, 'Atraso', net[turn], gross[turn], NULL, shift_date::VARCHAR
FROM bonuses JOIN late_days USING (report_date, worker_id)
WHERE turn <= len(net)
