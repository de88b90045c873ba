"""carelens: care-package audits and service dashboards for primary-care records on Spark.

The package reads health-service records (one row per coded service delivered),
computes the dashboard indicators and breakdowns, audits which care-package
items each patient received, and writes the results as tables and CSV reports.
Every job is a DataFrame plan that Spark optimizes and distributes.
"""

__version__ = "0.1.0"
