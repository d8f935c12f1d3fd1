-- Every score row with the latest age of its student.
WITH latest AS (
  SELECT student_id, age FROM students
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY line_no DESC) = 1
)
SELECT s.student_id, s.subject, s.score, l.age FROM scores s LEFT JOIN latest l USING (student_id)
