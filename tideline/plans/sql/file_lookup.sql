-- Every score row with the latest name of its student, '' when unknown.
WITH latest AS (
  SELECT student_id, name FROM students
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY line_no DESC) = 1
)
SELECT coalesce(l.name, '') AS name, s.subject, s.score FROM scores s LEFT JOIN latest l USING (student_id)
