WITH terms AS (
    SELECT student_id, year, term_name, coalesce(string_agg(course_id, '; ' ORDER BY course_id), '') AS course_ids,
           count(*) AS course_count, sum(credits) AS credits, rounded_mean(average_score) AS term_score,
           row_number() OVER (
               PARTITION BY student_id ORDER BY year, list_position(['Spring', 'Summer', 'Fall'], term_name)
           ) AS place
    FROM student_performance_master
    GROUP BY student_id, year, term_name
)
SELECT student_id, coalesce(place, 0)::INTEGER AS position, year, term_name, course_ids,
       coalesce(course_count, 0) AS course_count, coalesce(credits, 0)::BIGINT AS credits, term_score
FROM clean_students LEFT JOIN terms USING (student_id)
