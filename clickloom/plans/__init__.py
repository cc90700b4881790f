"""Jobs and reports: SQL over bound tables, the two-stage publish job, and
one function per report that reads a folder of tables and returns a
DataFrame."""
