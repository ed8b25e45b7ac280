"""Organisation data: employees, departments and projects, loaded from uploaded CSV files."""
