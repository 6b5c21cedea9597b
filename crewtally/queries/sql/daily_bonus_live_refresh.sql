-- needs: worker_day_bonus, rostered_tickets
WITH loaded_early AS (
    FROM rostered_tickets WHERE loaded_at < TIMESTAMP '2025-08-22'
), earlier AS (
    WITH rostered_tickets AS (FROM loaded_early),
         worker_day_totals AS ($worker_day_totals),
         priced_days AS ($priced_days)
    FROM ($worker_day_bonus)
), stages AS (
    SELECT unnest(['before', 'stopped']) AS stage, * FROM earlier
    UNION ALL
    SELECT 'after', * FROM worker_day_bonus
)
SELECT stage, business_date, count(*) AS bonus_rows, count(DISTINCT worker_id) AS workers,
       sum(points) AS points, sum(gross_bonus) AS gross_bonus
FROM stages GROUP BY ALL
