-- Valid flights with durations between real instants.
-- A wall time is read with the offset of the day before, unless only that of the day after shows
-- it. So a repeated one takes its earlier instant and a skipped one moves forward.
WITH numbered AS MATERIALIZED (
    SELECT * EXCLUDE (flight_duration), row_number() OVER () AS flight FROM utc_flights
), walls AS (
    SELECT flight, true AS departs, origin_zone AS zone,
           flight_date + to_minutes(dep_time_f) AS wall
    FROM numbered
    UNION ALL
    SELECT flight, false, dest_zone, flight_date + unnest([-1, 0, 1, 2]) + to_minutes(arr_time_f)
    FROM numbered
), zoned AS MATERIALIZED (
    SELECT * FROM walls
    WHERE zone IN (SELECT name FROM pg_timezone_names() WHERE len(name) > 3 OR name = 'UTC')
), readings AS (
    SELECT flight, departs,
           timezone(zone, wall - to_hours(24)) + to_hours(24) AS by_earlier,
           timezone(zone, wall + to_hours(24)) - to_hours(24) AS by_later,
           epoch(if(timezone(zone, by_earlier) <> wall AND timezone(zone, by_later) = wall,
                    by_later, by_earlier)) AS instant
    FROM zoned
), durations AS (
    SELECT flight, (min(a.instant - d.instant) / 60)::INT AS flight_duration
    FROM readings d JOIN readings a USING (flight)
    WHERE d.departs AND NOT a.departs AND a.instant >= d.instant
    GROUP BY flight
)
SELECT flight_date, airline, flight_number, origin, dest, actual_elapsed_time, flight_duration,
       flight_duration::BIGINT - actual_elapsed_time AS diff_minutes, dep_time, arr_time
FROM numbered LEFT JOIN durations USING (flight)
