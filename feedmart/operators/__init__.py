"""DataFrame transformations. Writes to tables and the data lake are left to the jobs."""
