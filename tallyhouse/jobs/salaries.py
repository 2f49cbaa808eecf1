"""Salary distribution metrics per employee, by department and company-wide.

Null salaries sort first and tie with each other. Departments are compared exactly, so null and
the empty string are distinct departments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import aggregate_by_keys
from tallyhouse.operators.frames import WindowFrame, with_range_frames, with_row_frames
from tallyhouse.operators.joins import skew_join, with_group_totals
from tallyhouse.operators.windows import partition_sum, running_sum, with_windows
from tallyhouse.plans.reuse import store_step
from tallyhouse.sources.warehouse import read_table


def _aggregate_salary_levels(
    employees: DataFrame, partition_by: Sequence[str], metric_expr: str
) -> DataFrame:
    """Evaluate the SQL expression ``metric_expr`` for each distinct salary in each ``partition_by`` group.

    The expression may use the employee counts ``n`` (at that salary), ``n_through`` (cumulative) and ``n_all``,
    and the cumulative payroll ``pay_through``. Salaries have low cardinality, so the result is small and can
    usually be joined back without shuffling the employees.
    """
    levels = store_step(
        aggregate_by_keys(
            employees, [*partition_by, "salary"], n="count(1)", pay="sum(salary)"
        )
    )
    cumulative = with_windows(
        levels,
        partition_by=partition_by,
        order_by=["salary"],
        n_through=running_sum("n"),
        n_all=partition_sum("n"),
        pay_through=running_sum("pay"),
    )
    return store_step(cumulative.selectExpr(*partition_by, "salary", metric_expr))


def salary_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative distribution (``cume_dist``) of each salary, company-wide and by department."""
    employees = read_table(spark, data_dir, "salaries")
    company_shares = _aggregate_salary_levels(
        employees, [], "n_through / n_all AS share_all"
    )
    dept_shares = _aggregate_salary_levels(
        employees, ["dept"], "n_through / n_all AS share_dept"
    )
    with_company_share = skew_join(
        employees, company_shares, ["salary"], nulls_match=True
    )
    return skew_join(
        with_company_share, dept_shares, ["dept", "salary"], nulls_match=True
    )


SALARY_CUMULATIVE_SHARE_SQL = """
SELECT emp_id, dept, salary, cume_dist() OVER (ORDER BY salary NULLS FIRST) AS share_all,
       cume_dist() OVER (PARTITION BY dept ORDER BY salary NULLS FIRST) AS share_dept
FROM salaries
"""


def salary_relative_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's salary ``percent_rank`` within the department, from 0 (lowest) to 1."""
    employees = read_table(spark, data_dir, "salaries")
    levels = _aggregate_salary_levels(
        employees, ["dept"], "(n_through - n) / greatest(n_all - 1, 1) AS relative_rank"
    )
    return skew_join(employees, levels, ["dept", "salary"], nulls_match=True)


SALARY_RELATIVE_RANK_SQL = """
SELECT emp_id, dept, salary, percent_rank() OVER (PARTITION BY dept ORDER BY salary NULLS FIRST) AS relative_rank
FROM salaries
"""


def salary_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the company-wide running total in ascending salary order and the department total to each employee."""
    employees = read_table(spark, data_dir, "salaries")
    levels = _aggregate_salary_levels(employees, [], "pay_through AS running_total")
    with_dept_totals = with_group_totals(employees, ["dept"], dept_total="sum(salary)")
    totals = skew_join(with_dept_totals, levels, ["salary"], nulls_match=True)
    return totals.select(*employees.columns, "running_total", "dept_total")


SALARY_RUNNING_TOTAL_SQL = """
SELECT emp_id, dept, salary, CAST(sum(salary) OVER (ORDER BY salary NULLS FIRST) AS BIGINT) AS running_total,
       CAST(sum(salary) OVER (PARTITION BY dept) AS BIGINT) AS dept_total
FROM salaries
"""


def salary_neighbour_rows(
    spark: SparkSession, data_dir: str, radius: int = 5
) -> DataFrame:
    """Count and sum salaries over a frame of ``radius`` rows before and after each employee, in salary order."""
    return with_row_frames(
        read_table(spark, data_dir, "salaries").select("emp_id", "salary"),
        order_by=["salary", "emp_id"],
        n_rows=WindowFrame("count", preceding=radius, following=radius),
        span_total=WindowFrame("sum", "salary", preceding=radius, following=radius),
    )


SALARY_NEIGHBOUR_ROWS_SQL = """
SELECT emp_id, salary, count(*) OVER span AS n_rows, CAST(sum(salary) OVER span AS BIGINT) AS span_total
FROM salaries WINDOW span AS (ORDER BY salary NULLS FIRST, emp_id ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
"""


def salary_neighbour_range(
    spark: SparkSession, data_dir: str, radius: int = 5
) -> DataFrame:
    """Count and sum the salaries within ``radius`` of each employee's salary, using a range frame."""
    return with_range_frames(
        read_table(spark, data_dir, "salaries").select("emp_id", "salary"),
        order_by="salary",
        n_rows=WindowFrame("count", preceding=radius, following=radius),
        span_total=WindowFrame("sum", "salary", preceding=radius, following=radius),
    )


SALARY_NEIGHBOUR_RANGE_SQL = """
SELECT emp_id, salary, count(*) OVER span AS n_rows, CAST(sum(salary) OVER span AS BIGINT) AS span_total
FROM salaries
WINDOW span AS (ORDER BY CAST(salary AS BIGINT) NULLS FIRST RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING)
"""
