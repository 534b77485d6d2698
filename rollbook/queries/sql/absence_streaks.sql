WITH class_days AS (
    SELECT enrollment_id, student_id, course_id, event_date, max(attended_flag) AS attended
    FROM clean_attendance JOIN clean_enrollments USING (student_id, course_id, year, term_name)
    GROUP BY ALL
), runs AS (
    SELECT *, max(event_date) OVER (PARTITION BY enrollment_id) AS final_day,
           row_number() OVER (PARTITION BY enrollment_id ORDER BY event_date)
               - row_number() OVER (PARTITION BY enrollment_id, attended ORDER BY event_date) AS run
    FROM class_days
)
SELECT enrollment_id, student_id, course_id, min(event_date) AS first_date, max(event_date) AS last_date,
       count(*) AS missed_days, max(event_date) = final_day AS still_open
FROM runs
WHERE attended = 0
GROUP BY enrollment_id, student_id, course_id, final_day, run
HAVING count(*) >= 3
