-- Notification events with the full name that orders them.
-- needs: daily_statement, penalty_summary
SELECT employee_id, worker_id, day_text, branch, vehicle, worker_name, first_name,
       trunc(points)::INTEGER AS whole_points, printf('%.2f', gross_bonus) AS bonus_text,
       speeding_text, late_text, early_text,
       coalesce(lost_fortnight, false) AS lost_fortnight,
       printf('%.2f', coalesce(absence_loss, 0)) AS absence_loss_text,
       printf('%.2f', coalesce(lateness_loss, 0)) AS lateness_loss_text,
       deeplink, full_name
FROM daily_statement LEFT JOIN penalty_summary USING (worker_id)
