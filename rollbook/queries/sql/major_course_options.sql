WITH declared AS (
    SELECT DISTINCT student_id, major, title_case(major) AS tidy_major FROM student_rows WHERE student_id IS NOT NULL
), offered AS (
    SELECT course_id, department, title_case(department) AS tidy_department FROM course_rows
)
SELECT student_id, major, count(DISTINCT course_id) FILTER (department = major) AS exact_course_count,
       count(DISTINCT course_id) AS tidy_course_count
FROM declared LEFT JOIN offered ON tidy_department = tidy_major
GROUP BY ALL
