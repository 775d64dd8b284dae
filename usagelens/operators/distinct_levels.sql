-- The distinct levels of all employees by numeric level, then text; numbered from 1.
-- {clean_employees} stands for the employee dimension query.
WITH employees AS ({clean_employees})
SELECT CAST(row_number() OVER (ORDER BY level_numeric, level) AS INTEGER) AS seq, level, level_numeric
FROM (SELECT DISTINCT level, level_numeric FROM employees)
