-- Worker-day totals with every intermediate step of the bonus.
-- needs: worker_day_totals, fortnights
SELECT t.*, f.fortnight,
       vehicle = 'CARRO' AS by_car,
       points + if(by_car, cancelled_recoveries, likely_swaps) AS effective_points,
       effective_points - if(by_car, 6, 5) AS margin,
       if(margin >= 0, 40, 0)::DOUBLE AS target_bonus,
       15 * greatest(margin, 0) AS extra_bonus,
       if(by_car, (swaps + support_pickups) / nullif(points - recovery_points - cancelled_recoveries, 0), 0)
           AS ratio,
       round(ratio::DECIMAL(28, 12), 2)::DOUBLE AS swap_ratio,
       (target_bonus + extra_bonus) * if(by_car AND ratio < 0.30, if(ratio < 0.15, 2.5, 2), 1)
           AS gross_bonus
FROM worker_day_totals t
JOIN fortnights f ON f.day = t.business_date
ANTI JOIN excluded_workers USING (worker_id)
