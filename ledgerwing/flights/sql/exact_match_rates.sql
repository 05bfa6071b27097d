WITH counts(basis, rollover, total_flights, matching_flights) AS (
    SELECT 'local', false, count(*), count(*) FILTER (signed_diff_minutes = 0) FROM local_flights
    UNION ALL
    SELECT 'local', true, count(*), count(*) FILTER (diff_minutes = 0) FROM local_flights
    UNION ALL
    SELECT 'utc', false, count(*), count(*) FILTER (signed_diff_minutes = 0) FROM utc_flights
    UNION ALL
    SELECT 'utc', true, count(*), count(*) FILTER (diff_minutes = 0) FROM utc_flights
)
SELECT *, (20000 * matching_flights + total_flights) // nullif(2 * total_flights, 0) * 0.01
              AS percent_matching
FROM counts
