WITH diffs AS (
    SELECT unnest([false, true]) AS rollover, unnest([signed_diff_minutes, diff_minutes]) AS diff,
           count(*) OVER () AS total
    FROM utc_flights
)
SELECT rollover,
       CASE WHEN diff IS NULL THEN 'missing'
            WHEN abs(diff) <= 1 THEN 'match'
            WHEN abs(abs(diff) - 60) <= 1 THEN 'dst'
            WHEN least(abs(diff + 1380), abs(diff + 1440), abs(diff + 1500)) <= 1 THEN 'rollover'
            ELSE 'other' END AS cause,
       count(*) AS num_flights,
       (20000 * count(*) + max(total)) // nullif(2 * max(total), 0) * 0.01 AS percent
FROM diffs
GROUP BY ALL
