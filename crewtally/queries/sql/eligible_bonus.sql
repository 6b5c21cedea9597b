-- needs: daily_bonus, fortnights
WITH kept AS (
    SELECT *, if(speeding = 1, 0, gross_bonus) AS net_bonus
    FROM daily_bonus JOIN fortnights ON day = business_date
    WHERE branch IN (
        SELECT branch FROM branch_plan
        WHERE planned_staff >= 4 AND regional_manager IS DISTINCT FROM 'Zorvan'
    )
)
SELECT worker_id, fortnight,
       row_number() OVER (
           PARTITION BY worker_id, fortnight
           ORDER BY net_bonus DESC, business_date, shift_kind, branch, gross_bonus DESC
       )::INTEGER AS bonus_rank,
       business_date, shift_kind, branch, gross_bonus, net_bonus, severe_speeding
FROM kept
