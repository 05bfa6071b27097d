-- Valid flights, once per pair of airport listings, with durations by their UTC clocks.
SELECT f.*, o.tzone AS origin_zone, d.tzone AS dest_zone,
       round(60 * o.tz)::INT AS origin_tz,
       round(60 * d.tz)::INT AS dest_tz,
       ((dep_time_f - origin_tz) % 1440 + 1440) % 1440 AS dep_time_utc,
       ((arr_time_f - dest_tz) % 1440 + 1440) % 1440 AS arr_time_utc,
       arr_time_utc - dep_time_utc AS signed_duration,
       (signed_duration + 1440) % 1440 AS flight_duration,
       signed_duration::BIGINT - actual_elapsed_time AS signed_diff_minutes,
       flight_duration::BIGINT - actual_elapsed_time AS diff_minutes,
       ((sched_arr_f - sched_dep_f + origin_tz - dest_tz) % 1440 + 1440) % 1440::BIGINT AS scheduled
FROM valid_flights f JOIN airports o ON o.faa = f.origin JOIN airports d ON d.faa = f.dest
