-- needs: priced_days, worker_day_durations, speed_flags, activity_flags, branch_day_metrics
SELECT b.business_date, b.shift_kind, vehicle, b.worker_id, b.branch,
       array_to_string([
           upper(word[1]) || word[2:]
           FOR word IN regexp_extract_all(lower(b.worker_name), '[^ .-]*[ .-]?')
       ], '') AS worker_name,
       if(by_car, speeding, 0) AS speeding, severe_speeding,
       points, swaps, recovery_points, cancelled_recoveries, support_pickups, likely_swaps,
       target_bonus, extra_bonus, swap_ratio, gross_bonus,
       total_min, on_site_min, travel_min, accept_min,
       activity_late, activity_early, headcount, sla_share, recovery_rate,
       format('https://example.com/?type={}&secao=1&data={}&usuario={}',
              lower(vehicle), b.business_date, b.worker_id) AS deeplink
FROM priced_days b
JOIN worker_day_durations d
  ON d.worker_id = b.worker_id AND d.business_date = b.business_date AND d.shift_kind = b.shift_kind
 AND d.branch IS NOT DISTINCT FROM b.branch AND d.worker_name IS NOT DISTINCT FROM b.worker_name
LEFT JOIN speed_flags s ON s.worker_id = b.worker_id AND s.trip_date = b.business_date
LEFT JOIN activity_flags a ON a.worker_id = b.worker_id AND a.shift_date = b.business_date
LEFT JOIN branch_day_metrics m ON m.branch = b.branch AND m.service_date = b.business_date
