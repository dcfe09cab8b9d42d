"""siteworks: PySpark jobs for a portfolio of construction projects.

``sources`` reads and writes the tracking tables and the request log,
``operators`` holds the jobs as DataFrame functions, ``functions`` the shared
column expressions, ``plans`` the runnable jobs of (spark, folder) and
``streaming`` the Structured Streaming jobs.
"""
