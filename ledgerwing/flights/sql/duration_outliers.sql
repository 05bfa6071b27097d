WITH quartiles AS (
    SELECT origin, dest,
           list_sort(list(actual_elapsed_time))[(count(*) + 3) // 4] AS q1,
           list_sort(list(actual_elapsed_time))[(3 * count(*) + 3) // 4] AS q3
    FROM valid_flights
    GROUP BY origin, dest
    HAVING count(*) >= 30
)
SELECT flight_date, airline, flight_number, origin, dest, actual_elapsed_time, q1, q3
FROM valid_flights JOIN quartiles USING (origin, dest)
WHERE actual_elapsed_time < q1 - 3 * (q3::BIGINT - q1)
   OR actual_elapsed_time > q3 + 3 * (q3::BIGINT - q1)
