-- One row per student id from its latest roster line.
SELECT student_id, name, age FROM students
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY line_no DESC) = 1
