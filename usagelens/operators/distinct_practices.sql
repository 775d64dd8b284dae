-- The distinct practices of all employees in code-point order, numbered from 1.
-- {clean_employees} stands for the employee dimension query.
WITH employees AS ({clean_employees})
SELECT CAST(row_number() OVER (ORDER BY practice) AS INTEGER) AS seq, practice
FROM (SELECT DISTINCT practice FROM employees)
