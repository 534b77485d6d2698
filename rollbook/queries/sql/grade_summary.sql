-- Scores are added as whole units of 10^-12, so the mean is rounded exactly.
SELECT student_id, course_id, year, semester, term_name,
       (2 * sum(round(score * 1e12)::HUGEINT) + count(*) * 10000000000) // (count(*) * 20000000000) / 100
           AS average_score,
       count(*) AS assessment_count
FROM clean_grades SEMI JOIN clean_enrollments USING (student_id, course_id, year, term_name)
GROUP BY ALL
