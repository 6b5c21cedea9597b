-- needs: fortnight_payout
WITH settled_on AS (
    SELECT day, if(day(day) <= 15, date_trunc('month', day)::DATE + 14, last_day(day)) + 2 AS cut
    FROM fortnights
), tickets_in_time AS (
    SELECT t.* FROM rostered_tickets t JOIN settled_on ON day = business_date WHERE loaded_at < cut
), completions_in_time AS (
    SELECT t.* FROM completions t JOIN settled_on ON day = service_date WHERE loaded_at < cut
), settled AS (
    WITH rostered_tickets AS (FROM tickets_in_time),
         worker_day_totals AS ($worker_day_totals),
         priced_days AS ($priced_days),
         worker_day_bonus AS ($worker_day_bonus),
         completions AS (FROM completions_in_time),
         branch_day_metrics AS ($branch_day_metrics),
         daily_bonus AS ($daily_bonus),
         eligible_bonus AS ($eligible_bonus),
         collective_gate AS ($collective_gate),
         severe_speed_forfeits AS ($severe_speed_forfeits)
    FROM ($fortnight_payout)
)
SELECT worker_id, fortnight, coalesce(settled.payout, 0) AS paid,
       coalesce(latest.payout, 0) AS due, round(due - paid, 2) AS correction
FROM settled FULL JOIN fortnight_payout latest USING (worker_id, fortnight)
WHERE correction <> 0
