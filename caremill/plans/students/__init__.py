"""Parse class files (one 31-field line per student) into a table and a text report."""
