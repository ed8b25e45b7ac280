"""Queries over employees, departments and projects. Duplicate input rows are not removed."""

from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    when,
)

from caremill.operators.joins import many_to_many_join, lookup_join
from caremill.operators.ranking import offset_page
from caremill.plans.organisation.loading import EMPLOYEE_COLUMNS, TABLE_SCHEMAS
from caremill.scratch import materialize
from caremill.sources.stored_sql import run_sql_file

SALARY_TRENDS_SQL = files(__package__) / "sql" / "salary_trends.sql"
SALARY_TRENDS_VIEW = "salary_trends"


def departments_at(
    departments: DataFrame, location: str, except_name: str
) -> DataFrame:
    """Return the departments in ``location`` whose name is non-null and not ``except_name``."""
    condition = (col("location") == location) & (col("dept_name") != except_name)
    return departments.where(condition).select(*TABLE_SCHEMAS["departments"])


def recent_hires(
    employees: DataFrame, after: date, size: int, offset: int
) -> DataFrame:
    """Return one page of the employees who joined after a date, newest first."""
    tiebreakers = [
        asc_nulls_last(name) for name in EMPLOYEE_COLUMNS if name != "join_date"
    ]
    recent = employees.where(col("join_date") > after).select(*EMPLOYEE_COLUMNS)
    return offset_page(recent, [desc("join_date"), *tiebreakers], size, offset)


def employees_located(
    employees: DataFrame, departments: DataFrame, pattern: str
) -> DataFrame:
    """Join employees to the departments whose location matches the SQL LIKE ``pattern``."""
    matching_depts = departments.where(col("location").like(pattern))
    return many_to_many_join(
        employees.select("dept_id", "first_name", "last_name"),
        matching_depts.select("dept_id", "dept_name", "location"),
        ["dept_id"],
    ).drop("dept_id")


def employee_projects(
    employees: DataFrame, departments: DataFrame, projects: DataFrame
) -> DataFrame:
    """Join each employee to every project in their department."""
    dept_projects = many_to_many_join(
        projects.select("dept_id", "proj_name"),
        departments.select("dept_id", "dept_name"),
        ["dept_id"],
    )
    employee_names = employees.select("dept_id", "emp_id", "first_name", "last_name")
    return many_to_many_join(employee_names, dept_projects, ["dept_id"]).drop("dept_id")


def projects_by_department(departments: DataFrame, projects: DataFrame) -> DataFrame:
    """Left join departments to their projects, keeping departments that have none."""
    return many_to_many_join(
        departments.select("dept_id", "dept_name"),
        projects.select("dept_id", "proj_name", "proj_id"),
        ["dept_id"],
        "left",
    ).drop("dept_id")


def headcounts(employees: DataFrame) -> DataFrame:
    """Count the employee rows with a non-null id per department."""
    return employees.groupBy("dept_id").agg(count("emp_id").alias("emp_cnt"))


def with_several_projects(projects: DataFrame) -> DataFrame:
    """Return the departments that have more than one project row with a non-null id."""
    counts = projects.groupBy("dept_id").agg(count("proj_id").alias("proj_cnt"))
    return counts.where(col("proj_cnt") > 1)


def well_funded_employees(
    employees: DataFrame, departments: DataFrame, budget: int
) -> DataFrame:
    """Return the employees of departments whose budget exceeds ``budget``."""
    funded_dept_ids = (
        departments.where(col("budget") > budget).select("dept_id").distinct()
    )
    matched = lookup_join(employees, funded_dept_ids, ["dept_id"], "left_semi")
    return matched.select("emp_id", "first_name", "last_name")


def budgets_by_location(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Aggregate headcount and total and mean budget by location, weighted by employee count."""
    employee_counts = employees.groupBy("dept_id").agg(
        count("*").alias("staff"), count("emp_id").alias("identified")
    )
    weighted_sum = F.sum(col("budget").cast("decimal(19,0)") * col("staff"))
    total_weight = F.sum(when(isnotnull("budget"), col("staff")))
    return (
        lookup_join(departments, employee_counts, ["dept_id"], "inner")
        .groupBy("location")
        .agg(
            weighted_sum.cast("bigint").alias("total_dept_budget"),
            (weighted_sum.cast("double") / total_weight).alias("average_dept_budget"),
            F.sum("identified").alias("emp_cnt"),
        )
    )


def staffing_at(
    employees: DataFrame, departments: DataFrame, projects: DataFrame, location: str
) -> DataFrame:
    """Count distinct employees and projects per department name and budget in one location."""
    local_depts = departments.where(col("location") == location)
    distinct_depts = materialize(
        local_depts.select("dept_id", "dept_name", "budget").distinct()
    )
    emp_ids = employees.selectExpr("dept_id", "emp_id AS id", "true AS is_employee")
    proj_ids = projects.selectExpr("dept_id", "proj_id AS id", "false AS is_employee")
    joined = lookup_join(
        emp_ids.union(proj_ids).dropna(), distinct_depts, ["dept_id"], "inner"
    )
    return (
        joined.unionByName(distinct_depts, allowMissingColumns=True)
        .drop("dept_id")
        .distinct()
        .groupBy("dept_name", "budget")
        .agg(
            count_if("is_employee").alias("emp_cnt"),
            count_if(~col("is_employee")).alias("proj_cnt"),
        )
    )


def query_salary_trend(
    employees: DataFrame, departments: DataFrame, dept_name: str
) -> DataFrame:
    """Register the salary trends temp view and return its rows for ``dept_name``."""
    spark = employees.sparkSession
    trends = run_sql_file(
        spark, SALARY_TRENDS_SQL, employees=employees, departments=departments
    )
    trends.createOrReplaceTempView(SALARY_TRENDS_VIEW)
    return spark.sql(
        f"SELECT * FROM {SALARY_TRENDS_VIEW} WHERE dept_name = :name",
        {"name": dept_name},
    )
