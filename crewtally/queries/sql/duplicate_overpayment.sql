-- needs: worker_day_bonus
WITH distinct_services AS (
    SELECT DISTINCT * EXCLUDE (loaded_at) FROM services
), distinct_shifts AS (
    SELECT DISTINCT * FROM shifts
), clean AS (
    WITH services AS (FROM distinct_services),
         shifts AS (FROM distinct_shifts),
         rostered_tickets AS ($rostered_tickets),
         worker_day_totals AS ($worker_day_totals),
         priced_days AS ($priced_days)
    SELECT worker_id, business_date, sum(points) AS clean_points, sum(gross_bonus) AS clean_bonus
    FROM priced_days GROUP BY ALL
), paid AS (
    SELECT worker_id, business_date, sum(points) AS paid_points, sum(gross_bonus) AS paid_bonus
    FROM worker_day_bonus GROUP BY ALL
)
SELECT worker_id, business_date, paid_points, clean_points, paid_bonus, clean_bonus,
       paid_bonus - clean_bonus AS overpaid
FROM paid JOIN clean USING (worker_id, business_date)
WHERE overpaid <> 0
