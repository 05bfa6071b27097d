-- Every report with its clocks as minutes of the day, null where impossible.
SELECT *,
       CASE WHEN dep_time BETWEEN 0 AND 2400 AND dep_time % 100 <= 59
            THEN dep_time // 100 * 60 + dep_time % 100 END AS dep_time_f,
       CASE WHEN arr_time BETWEEN 0 AND 2400 AND arr_time % 100 <= 59
            THEN arr_time // 100 * 60 + arr_time % 100 END AS arr_time_f,
       CASE WHEN sched_dep_time BETWEEN 0 AND 2400 AND sched_dep_time % 100 <= 59
            THEN sched_dep_time // 100 * 60 + sched_dep_time % 100 END AS sched_dep_f,
       CASE WHEN sched_arr_time BETWEEN 0 AND 2400 AND sched_arr_time % 100 <= 59
            THEN sched_arr_time // 100 * 60 + sched_arr_time % 100 END AS sched_arr_f
FROM flights
