SELECT entity, try_cast(coalesce(highest, 0)::HUGEINT + 1 AS BIGINT) AS next_number, prefix || next_number AS next_id
FROM (
    SELECT 'student' AS entity, '' AS prefix, max(student_id) AS highest FROM student_rows
    UNION ALL SELECT 'enrollment', '', max(enrollment_id) FROM prepare_base_enrollments
    UNION ALL SELECT 'course', 'COURSE', max(try_cast(regexp_extract(courseid, '\d+$') AS BIGINT)) FROM courses
)
