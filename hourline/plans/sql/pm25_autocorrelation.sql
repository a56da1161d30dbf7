SELECT city, lag_hours, count(*) AS n_pairs,
       if(min(earlier) < max(earlier) AND min(later) < max(later), corr(earlier, later), NULL)
           AS correlation
FROM ({{lagged_pairs}})
GROUP BY ALL
