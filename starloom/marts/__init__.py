"""Data marts for the eight subject areas. Each package has the same layout:

- `tables.py` builds the staging, dimension and fact tables;
- `views.py` defines the reports in Spark SQL;
- `queries.py` has one entry point per job or report, each taking a SparkSession and a source directory;
- `expected.py` defines DuckDB reference queries over the raw tables, which give the tests their expected results.
"""
