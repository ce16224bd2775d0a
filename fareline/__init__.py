"""fareline: a bronze / silver / gold ride-data warehouse on Apache Spark.

Loads landed CSV files into bronze tables with row lineage and a load log,
keeps silver in step with bronze (in full or as a stream), computes the
executive, city and passenger KPI marts, runs rule-driven quality checks,
masks tagged columns by role and reports effective access from grant history.
"""

__version__ = "0.1.0"
