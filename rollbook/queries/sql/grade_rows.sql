-- Raw marks with empty texts as null and every field read.
SELECT *, whole_number(studentid) AS student_id, code_case(courseid) AS course_id,
       decimal_number(score) AS points, iso_date(stretch) AS event_date
FROM (SELECT gradeid, nullif(COLUMNS(* EXCLUDE gradeid), ''), date_stretch(eventdate) AS stretch FROM grades)
