"""racelake: ultra-race results analytics on Apache Spark.

Landed result files become a cleaned results table, a star schema and
reports, through DataFrame operators (``operators``), column expressions
(``functions``), file and table sources (``sources``), streams
(``streaming``) and runnable jobs and refreshes (``plans``).
"""
