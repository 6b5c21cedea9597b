-- needs: priced_days
WITH workers AS (
    SELECT worker_id, count(*) AS bonus_rows,
           count(*) FILTER (margin >= -1 AND margin < 0) AS just_below,
           count(*) FILTER (margin >= 0 AND margin < 1) AS just_on
    FROM priced_days
    GROUP BY ALL
)
SELECT *, just_on / nullif(just_below + just_on, 0) AS on_share,
       sum(just_on) OVER peers / nullif(sum(just_below + just_on) OVER peers, 0) AS peer_on_share
FROM workers
WINDOW peers AS (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
