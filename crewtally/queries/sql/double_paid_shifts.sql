-- needs: worker_day_bonus
WITH one_row_each AS (
    SELECT DISTINCT ON (worker_id, shift_date, coalesce(start_s > end_s, false))
           * REPLACE ('' AS branch, '' AS worker_name)
    FROM shifts
), due AS (
    WITH shifts AS (FROM one_row_each),
         rostered_tickets AS ($rostered_tickets),
         worker_day_totals AS ($worker_day_totals)
    SELECT worker_id, business_date, shift_kind, gross_bonus AS due_bonus FROM ($priced_days)
), paid AS (
    SELECT worker_id, business_date, shift_kind, count(*) AS bonus_rows,
           if(count(DISTINCT [branch]) = 1, 'name', 'branch') AS cause,
           sum(gross_bonus) AS paid_bonus
    FROM worker_day_bonus
    GROUP BY worker_id, business_date, shift_kind
)
SELECT *, paid_bonus - due_bonus AS excess
FROM paid JOIN due USING (worker_id, business_date, shift_kind)
WHERE bonus_rows > 1 AND excess <> 0
