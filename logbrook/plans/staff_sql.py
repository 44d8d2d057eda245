"""DuckDB statements stating what the staff jobs return (views: staff, departments)."""

# Means are rounded half-up in exact integer arithmetic (values carry at most 8 decimals).

DEPARTMENT_JOIN_SQL = """
SELECT s.emp_id, s.ename, s.deptno, d.dname FROM staff s JOIN departments d ON s.deptno = d.deptno
"""

DEPARTMENT_LEFT_JOIN_SQL = """
SELECT s.emp_id, s.ename, s.deptno, coalesce(d.dname, 'no') AS dname
FROM staff s LEFT JOIN departments d ON s.deptno = d.deptno
"""

AVERAGE_SALARY_SQL = """
SELECT deptno, CASE WHEN count(sal) > 0 THEN CAST((2 * sum(CAST(round(sal * 100000000) AS HUGEINT)) + 1000000 * count(sal)) // (2000000 * count(sal)) AS DOUBLE) / 100 END AS avg_sal FROM staff GROUP BY deptno
"""

SALARY_TOTAL_SQL = "SELECT deptno, sum(sal) AS total_sal FROM staff GROUP BY deptno"

SALARY_VALUES_SQL = """
SELECT deptno,
  coalesce(list_sort(list(sal) FILTER (WHERE sal IS NOT NULL)), []::DOUBLE[]) AS salaries,
  coalesce(sum(sal), 0.0) AS total_sal
FROM staff GROUP BY deptno
"""

SALARY_GLOBAL_TOTAL_SQL = "SELECT sum(sal) AS total_sal, count(*) AS n FROM staff"

TOP_2_SALARIES_SQL = """
SELECT sal FROM (SELECT sal FROM staff WHERE sal IS NOT NULL ORDER BY sal DESC LIMIT 2) ORDER BY sal
"""

FIRST_20_SQL = "SELECT * FROM staff ORDER BY emp_id LIMIT 20"

LOWER_NAMES_SQL = "SELECT emp_id, lower(ename) AS ename_lower FROM staff"

STAFF_SQL = "SELECT * FROM staff"

DEPARTMENTS_SQL = "SELECT * FROM departments"
