"""Back-office reports, data loads and data quality checks for Spark.

Every job is a function ``job(spark, data_dir, *, ...)`` that returns a DataFrame. Jobs that
write tables take an ``output_dir``. ``cuadre.jobs`` lists them, and ``python -m cuadre`` runs them.
"""

__version__ = "0.1.0"
