-- needs: worker_day_bonus, rostered_tickets
WITH in_time AS (
    SELECT * FROM rostered_tickets WHERE loaded_at < business_date + 2
), told AS (
    WITH rostered_tickets AS (FROM in_time),
         worker_day_totals AS ($worker_day_totals),
         priced_days AS ($priced_days)
    SELECT worker_id, business_date, sum(gross_bonus) AS bonus FROM priced_days GROUP BY ALL
), settled AS (
    SELECT worker_id, business_date, sum(gross_bonus) AS bonus FROM worker_day_bonus GROUP BY ALL
)
SELECT worker_id, business_date, coalesce(told.bonus, 0) AS told_bonus,
       settled.bonus AS final_bonus, final_bonus - told_bonus AS difference
FROM settled LEFT JOIN told USING (worker_id, business_date)
WHERE difference <> 0
