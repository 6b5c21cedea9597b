SELECT employee_id, worker_key, full_name, email, role, branch, branch_code
FROM employees
WHERE role IN ('Auxiliar de rua', 'Agente de Suporte de Rua') AND NOT terminated
