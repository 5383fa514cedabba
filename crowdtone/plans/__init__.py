"""Named queries: each takes a SparkSession and a data directory, and returns a DataFrame.

They bind the library's operators and jobs to the standard tables and to the settings in `inputs`.
Queries that run a job write to a new subdirectory of the shared work directory. Each
`<module>_sql` holds the reference DuckDB SQL that the tests compare the query results against.
"""
