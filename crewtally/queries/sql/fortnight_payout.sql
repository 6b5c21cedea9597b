-- needs: eligible_bonus, attendance_incidents, collective_gate, severe_speed_forfeits, fortnights
WITH fates AS (
    SELECT b.*, CASE
        WHEN (SELECT bool_or(absent) OR count(*) FILTER (late) >= b.bonus_rank
              FROM attendance_incidents i
              WHERE i.worker_id = b.worker_id AND i.fortnight = b.fortnight) THEN 'attendance'
        WHEN NOT EXISTS (FROM collective_gate g
                         WHERE released AND g.branch = b.branch
                           AND g.business_date = b.business_date) THEN 'gate'
        WHEN EXISTS (FROM severe_speed_forfeits s
                     WHERE s.worker_id = b.worker_id AND s.fortnight = b.fortnight) THEN 'severe'
        ELSE 'kept' END AS fate
    FROM eligible_bonus b
), totals AS (
    SELECT worker_id, fortnight, sum(gross_bonus) AS gross,
           sum(gross_bonus - net_bonus) AS speeding_loss,
           sum(if(fate = 'attendance', net_bonus, 0)) AS attendance_loss,
           sum(if(fate = 'gate', net_bonus, 0)) AS gate_loss,
           sum(if(fate = 'severe', net_bonus, 0)) AS severe_loss,
           sum(if(fate = 'kept', net_bonus, 0))::DECIMAL(18, 2) AS balance
    FROM fates
    GROUP BY ALL
), tools AS (
    SELECT worker_id, fortnight, sum(amount) AS cost
    FROM tool_losses JOIN fortnights ON day = loss_date
    GROUP BY ALL
)
SELECT totals.* EXCLUDE (balance),
       if(cost > 0, least(cost, balance), 0)::DOUBLE AS tool_deduction,
       if(cost > 0, greatest(balance - cost, 0), balance)::DOUBLE AS payout
FROM totals LEFT JOIN tools USING (worker_id, fortnight)
