WITH RECURSIVE people AS (
    SELECT student_id, title_case(firstname) AS given, title_case(lastname) AS family, iso_date(dateofbirth) AS born
    FROM student_rows
), links AS (
    SELECT DISTINCT one.student_id, other.student_id AS linked_id
    FROM people AS one JOIN people AS other USING (given, family, born)
    WHERE given <> '' AND family <> '' AND one.student_id <> other.student_id
), reachable AS (
    SELECT student_id, linked_id FROM links
    UNION
    SELECT reachable.student_id, links.linked_id FROM reachable JOIN links ON links.student_id = reachable.linked_id
)
SELECT student_id, min(linked_id) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
