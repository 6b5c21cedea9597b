SELECT if(grouping(branch) = 1, 'all', 'branch') AS scope, branch, count(status) AS sent,
       count(*) - count(status) AS not_sent, count(status) / nullif(count(*), 0) AS sent_share
FROM submissions
GROUP BY ROLLUP (branch)
