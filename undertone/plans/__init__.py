"""Whole jobs, composed from the operators.

Most take a session and the folder of a data set (see ``dataset``) and return their result. Beside each
module, one ending in ``_sql`` states the same results in DuckDB's SQL, as an independent test.
"""
