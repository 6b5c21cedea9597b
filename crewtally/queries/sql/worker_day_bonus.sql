-- needs: priced_days
SELECT business_date, shift_kind, branch, worker_name, worker_id, vehicle, points,
       effective_points, target_bonus, extra_bonus, swap_ratio, gross_bonus
FROM priced_days
