SELECT dep_time, dep_time // 100 * 60 + dep_time % 100 AS dep_minutes,
       arr_time, arr_time // 100 * 60 + arr_time % 100 AS arr_minutes,
       arr_time::BIGINT - dep_time AS hhmm_diff, actual_elapsed_time AS flight_duration
FROM flights
