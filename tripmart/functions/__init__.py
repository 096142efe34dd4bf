"""Column expressions that use only Spark's built-in functions and run inside the JVM.

Larger expressions are written in Spark SQL and take column names or SQL expressions as strings.
Every `Column` operator is a call into the JVM, and thousands of calls would add seconds to a job.
"""
