"""Jobs: each reads named tables under a root folder, runs operators and returns a DataFrame.

Every job takes ``(spark, root)`` plus keyword parameters whose defaults describe the standard
reporting window, so a scheduler can call any of them the same way.
"""
