-- Valid flights with durations by their local clocks.
SELECT *,
       arr_time_f - dep_time_f AS signed_duration,
       signed_duration + if(signed_duration < 0, 1440, 0) AS flight_duration,
       signed_duration::BIGINT - actual_elapsed_time AS signed_diff_minutes,
       flight_duration::BIGINT - actual_elapsed_time AS diff_minutes
FROM valid_flights
