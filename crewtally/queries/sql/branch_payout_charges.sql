-- needs: fortnight_payout, eligible_bonus, rostered_tickets, fortnights
WITH served AS (
    SELECT worker_id, fortnight, branch AS roster_branch, served_branch, sum(points) AS points,
           round(any_value(payout) * 100)::HUGEINT AS cents
    FROM rostered_tickets
    JOIN fortnights ON day = business_date
    JOIN fortnight_payout USING (worker_id, fortnight)
    SEMI JOIN eligible_bonus USING (worker_id, business_date, shift_kind, branch)
    WHERE payout > 0
    GROUP BY ALL
), weighted AS (
    SELECT *, if(sum(points) OVER (PARTITION BY worker_id, fortnight) = 0, 1, 2 * points)::HUGEINT
              AS weight
    FROM served
), quotas AS (
    SELECT *, cents * weight // sum(weight) OVER payout AS rounded_down,
           cents * weight % sum(weight) OVER payout AS remainder
    FROM weighted WINDOW payout AS (PARTITION BY worker_id, fortnight)
)
SELECT worker_id, fortnight, roster_branch, served_branch, points,
       (rounded_down + (
           row_number() OVER (payout ORDER BY remainder DESC, roster_branch, served_branch NULLS LAST)
           <= cents - sum(rounded_down) OVER payout
       )::INTEGER) / 100 AS charge
FROM quotas WINDOW payout AS (PARTITION BY worker_id, fortnight)
