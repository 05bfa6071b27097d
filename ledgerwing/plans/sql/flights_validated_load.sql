WITH codes AS (SELECT faa, count(*) AS listings, max(tz) AS tz FROM airports GROUP BY faa)
SELECT date_trunc('month', flight_date)::DATE AS month,
       CASE WHEN cancelled <> 0 THEN 'cancelled'
            WHEN diverted <> 0 THEN 'diverted'
            WHEN cancelled IS NULL OR diverted IS NULL THEN 'missing_flag'
            WHEN dep_time IS NULL OR arr_time IS NULL OR actual_elapsed_time IS NULL
                THEN 'missing_time'
            WHEN dep_time_f IS NULL OR arr_time_f IS NULL THEN 'bad_clock'
            WHEN o.faa IS NULL OR d.faa IS NULL THEN 'unknown_airport'
            WHEN o.listings > 1 OR d.listings > 1 THEN 'ambiguous_airport'
            WHEN o.tz IS NULL OR d.tz IS NULL THEN 'missing_offset'
            ELSE 'accepted' END AS outcome,
       count(*) AS n_rows
FROM decoded_flights LEFT JOIN codes o ON o.faa = origin LEFT JOIN codes d ON d.faa = dest
GROUP BY ALL
