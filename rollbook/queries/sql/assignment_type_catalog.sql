WITH found AS (
    SELECT DISTINCT title_case(assignmenttype) AS assignment_type FROM grades WHERE trimmed(assignmenttype) <> ''
)
SELECT assignment_type, false AS is_default FROM found WHERE (SELECT count(*) FROM found) >= 2
UNION ALL
SELECT unnest(['Quiz', 'Assignment', 'Midterm', 'Final']), true WHERE (SELECT count(*) FROM found) < 2
