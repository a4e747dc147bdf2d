SELECT employee_id, name, job_title, hire_date FROM employees
