-- needs: worker_day_bonus, ticket_feed_upsert
WITH loaded AS (
    SELECT worker_id, business_date, sum(points) AS points, sum(gross_bonus) AS bonus
    FROM worker_day_bonus GROUP BY ALL
), corrected AS (
    WITH services AS (FROM ticket_feed_upsert),
         fortnights AS ($fortnights),
         rostered_tickets AS ($rostered_tickets),
         worker_day_totals AS ($worker_day_totals),
         priced_days AS ($priced_days)
    SELECT worker_id, business_date, sum(points) AS points, sum(gross_bonus) AS bonus
    FROM priced_days GROUP BY ALL
)
SELECT worker_id, business_date,
       coalesce(loaded.points, 0) AS loaded_points,
       coalesce(corrected.points, 0) AS corrected_points,
       coalesce(loaded.bonus, 0) AS loaded_bonus,
       coalesce(corrected.bonus, 0) AS corrected_bonus,
       corrected_bonus - loaded_bonus AS difference
FROM loaded FULL JOIN corrected USING (worker_id, business_date)
WHERE difference <> 0
