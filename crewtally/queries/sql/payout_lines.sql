-- needs: eligible_bonus, attendance_standing, collective_gate, severe_speed_forfeits
SELECT b.* EXCLUDE (severe_speeding),
       CASE WHEN net_bonus < gross_bonus THEN 'speeding'
            WHEN absent_days > 0 THEN 'absence'
            WHEN late_days >= bonus_rank THEN 'lateness'
            WHEN NOT released THEN 'collective_gate'
            WHEN severe_days > 0 THEN 'severe_speeding' END AS lost_to,
       if(lost_to IS NULL, net_bonus, 0) AS kept
FROM eligible_bonus b
JOIN (SELECT DISTINCT branch, business_date, released FROM collective_gate)
    USING (branch, business_date)
LEFT JOIN attendance_standing USING (worker_id, fortnight)
LEFT JOIN severe_speed_forfeits USING (worker_id, fortnight)
