"""Publish the organisation reports from a consistent snapshot of the loaded tables."""

from datetime import date

from caremill.plans.organisation import staffing
from caremill.plans.organisation.loading import TABLE_SCHEMAS
from caremill.session import run_in_parallel
from caremill.sources.store import Transaction

# Parameters of the published reports, also used as defaults by the jobs of the same names.
LOCATION = "India"
LOCATION_PATTERN = "%Ind%"
EXCEPT_NAME = "DevOps"
BUDGET = 500_000
HIRED_AFTER = date(2021, 3, 15)
PAGE_SIZE = 2
PAGE_OFFSET = 2


def publish_reports(txn: Transaction) -> list[str]:
    """Overwrite all ten report tables without reading any uploads, and return their names."""
    employees, departments, projects = map(txn.read, TABLE_SCHEMAS)
    reports = {
        "departments_filter": (
            staffing.departments_at,
            departments,
            LOCATION,
            EXCEPT_NAME,
        ),
        "recent_hires_page": (
            staffing.recent_hires,
            employees,
            HIRED_AFTER,
            PAGE_SIZE,
            PAGE_OFFSET,
        ),
        "employees_by_location": (
            staffing.employees_located,
            employees,
            departments,
            LOCATION_PATTERN,
        ),
        "employee_project_pairs": (
            staffing.employee_projects,
            employees,
            departments,
            projects,
        ),
        "department_projects": (staffing.projects_by_department, departments, projects),
        "department_headcount": (staffing.headcounts, employees),
        "multi_project_departments": (staffing.with_several_projects, projects),
        "high_budget_employees": (
            staffing.well_funded_employees,
            employees,
            departments,
            BUDGET,
        ),
        "location_budget_summary": (
            staffing.budgets_by_location,
            employees,
            departments,
        ),
        "department_staffing": (
            staffing.staffing_at,
            employees,
            departments,
            projects,
            LOCATION,
        ),
    }

    def publish_report(name: str) -> None:
        build_report, *args = reports[name]
        txn.replace(name, build_report(*args))

    run_in_parallel(txn.store.spark, publish_report, list(reports))
    return list(reports)
