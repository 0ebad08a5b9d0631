"""The jobs: each function reads the operator tables under a root folder and
returns (or writes) one report.  Query functions take ``(spark, root)``."""
