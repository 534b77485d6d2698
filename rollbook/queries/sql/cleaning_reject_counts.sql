-- For each table: the number of raw rows, and the number left after each rule in turn.
WITH keyed_enrollments AS (
    SELECT year FROM enrollment_rows
    WHERE enrollment_id IS NOT NULL AND student_id IS NOT NULL AND course_id IS NOT NULL AND term_name IS NOT NULL
      AND year IS NOT NULL
), marks AS (
    SELECT student_id IS NOT NULL AND course_id IS NOT NULL AS keyed, points BETWEEN 0 AND 100 AS valid, event_date
    FROM (SELECT DISTINCT student_id, course_id, assignmenttype, score, eventdate, points, event_date FROM grade_rows)
), roll_calls AS (
    SELECT student_id IS NOT NULL AND course_id IS NOT NULL AS keyed, status IS NOT NULL AS valid, event_date
    FROM (SELECT DISTINCT student_id, course_id, attendancestatus, eventdate, status, event_date FROM attendance_rows)
), funnels AS (
    SELECT 'students' AS table_name, ['missing_key', 'repeated_id', 'kept'] AS outcomes,
           [count(*), count(student_id), count(DISTINCT student_id)] AS remaining
    FROM student_rows
    UNION ALL
    SELECT 'courses', ['missing_key', 'repeated_id', 'kept'], [count(*), count(course_id), count(DISTINCT course_id)]
    FROM course_rows
    UNION ALL
    SELECT 'enrollments',
           ['missing_key', 'year_range', 'repeated_id', 'repeated_key', 'unknown_student', 'unknown_course', 'kept'],
           [(SELECT count(*) FROM enrollments),
            (SELECT count(*) FROM keyed_enrollments),
            (SELECT count(*) FROM keyed_enrollments WHERE year BETWEEN 2000 AND 2100),
            (SELECT count(*) FROM enrollments_by_id),
            (SELECT count(*) FROM enrollments_by_key),
            (SELECT count(*) FROM enrollments_by_key SEMI JOIN clean_students USING (student_id)),
            (SELECT count(*) FROM clean_enrollments)]
    UNION ALL
    SELECT 'grades', ['repeated', 'missing_key', 'bad_score', 'bad_date', 'kept'],
           [(SELECT count(*) FROM grades), count(*), count(*) FILTER (keyed), count(*) FILTER (keyed AND valid),
            count(event_date) FILTER (keyed AND valid)]
    FROM marks
    UNION ALL
    SELECT 'attendance', ['repeated', 'missing_key', 'bad_status', 'bad_date', 'kept'],
           [(SELECT count(*) FROM attendance), count(*), count(*) FILTER (keyed), count(*) FILTER (keyed AND valid),
            count(event_date) FILTER (keyed AND valid)]
    FROM roll_calls
)
SELECT table_name, unnest(outcomes) AS outcome, unnest(remaining) - coalesce(unnest(remaining[2:]), 0) AS row_count
FROM funnels
