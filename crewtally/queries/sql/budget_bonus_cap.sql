-- Tries every whole cap.
-- needs: priced_days
WITH paid AS (
    SELECT branch, fortnight, gross_bonus,
           max(gross_bonus) OVER (PARTITION BY branch, fortnight)::BIGINT AS highest
    FROM priced_days WHERE gross_bonus > 0 AND branch IS NOT NULL
), trials AS (
    SELECT branch, fortnight, sum(gross_bonus) AS cost, daily_cap,
           sum(least(gross_bonus, daily_cap)) AS capped_cost,
           count(*) FILTER (gross_bonus > daily_cap) AS capped_rows
    FROM (SELECT *, unnest(generate_series(0, highest)) AS daily_cap FROM paid)
    GROUP BY branch, fortnight, daily_cap
)
SELECT * FROM trials
WHERE capped_cost * 10 <= cost * 9
QUALIFY daily_cap = max(daily_cap) OVER (PARTITION BY branch, fortnight)
