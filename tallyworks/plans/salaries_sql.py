"""DuckDB statements of what the salary jobs compute, used to test them."""

AVERAGE_SALARY = "SELECT CAST(avg(salary) AS DOUBLE) AS average_salary FROM employees"
EMPLOYEE_RECORDS = "SELECT name, salary FROM employees"
SALARIES_ABOVE_5000 = "SELECT name, salary FROM employees WHERE salary > 5000"
