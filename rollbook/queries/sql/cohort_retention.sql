WITH starts AS (
    SELECT student_id, year AS cohort_year, semester AS cohort_semester
    FROM clean_enrollments
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY year, semester) = 1
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_year, cohort_semester) AS cohort_size FROM starts
)
SELECT *, (20000 * student_count + cohort_size) // (2 * cohort_size) / 100 AS retained_percentage
FROM (
    SELECT cohort_year, cohort_semester, 2 * (year - cohort_year) + semester - cohort_semester AS semesters_later,
           cohort_size, count(DISTINCT student_id) AS student_count
    FROM clean_enrollments JOIN cohorts USING (student_id)
    GROUP BY ALL
)
