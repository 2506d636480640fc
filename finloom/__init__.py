"""finloom: curation, quality control, analytics and price modelling of financial tables on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``finloom.operators``), column
expressions (``finloom.functions``), readers and writers (``finloom.sources``), streaming jobs
(``finloom.streaming``) and end-to-end jobs that read a folder of tables (``finloom.plans``).
"""

__version__ = "0.1.0"
