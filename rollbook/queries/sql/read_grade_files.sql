WITH matched AS (
    SELECT lineid, filename,
           CASE WHEN regexp_full_match(linetext || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN regexp_extract_all(linetext || ',', '("([^"]|"")*"|[^",]*),', 1) END AS written
    FROM grade_file_lines
    WHERE trimmed(linetext) <> '' AND linetext <> 'GradeID,StudentID,CourseID,AssignmentType,Score,Date'
), unquoted AS (
    SELECT *, list_transform(written, lambda field: nullif(
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS fields
    FROM matched
)
SELECT lineid AS line_id, filename AS file_name, fields[1] AS gradeid, fields[2] AS studentid, fields[3] AS courseid,
       fields[4] AS assignmenttype, fields[5] AS score, fields[6] AS eventdate,
       CASE WHEN len(fields) = 6 THEN 'ok' WHEN len(fields) < 6 THEN 'short' WHEN len(fields) > 6 THEN 'long'
            ELSE 'broken' END AS shape
FROM unquoted
