"""Ad hoc SQL queries over the source tables and the tables derived by other jobs."""
