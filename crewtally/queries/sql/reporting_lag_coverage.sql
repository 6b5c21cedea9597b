-- needs: rostered_tickets, fortnights
WITH waits AS (
    SELECT worker_id, business_date, fortnight,
           (max(loaded_at)::DATE - business_date + 1)::INTEGER AS lag_days
    FROM rostered_tickets
    JOIN fortnights ON day = business_date
    ANTI JOIN excluded_workers USING (worker_id)
    GROUP BY worker_id, business_date, fortnight
)
SELECT fortnight, lag_days, count(*) AS worker_days,
       (SELECT avg((other.lag_days <= w.lag_days)::INTEGER)
        FROM waits other WHERE other.fortnight = w.fortnight) AS complete_share
FROM waits w
GROUP BY fortnight, lag_days
