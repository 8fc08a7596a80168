"""Query entry points with the signature `(spark, data_dir)` that run on a folder of exported tables.

Audits, reports and models read the exports directly. Jobs that write run in a sandbox: the exports are loaded into
a new lake in the shared folder, the production job runs there, and the query returns what the job wrote. The exports
are never modified.

Each module has a companion `<module>_sql.py` with reference queries in DuckDB SQL; the tests compare their results.
"""
