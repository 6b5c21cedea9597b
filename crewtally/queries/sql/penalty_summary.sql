-- needs: penalty_daily_history
SELECT worker_id, fortnight, lost_fortnight, absence_loss, lateness_loss
FROM penalty_daily_history JOIN report USING (report_date)
