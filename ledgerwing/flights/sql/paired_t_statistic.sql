SELECT rollover, count(diff) AS n, avg(diff) AS mean_diff, stddev_samp(diff) AS std_diff,
       avg(diff) * sqrt(count(diff)) / nullif(stddev_samp(diff), 0) AS t_statistic,
       nullif(count(diff), 0) - 1 AS degrees_of_freedom
FROM local_diffs
GROUP BY rollover
