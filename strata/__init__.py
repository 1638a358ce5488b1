"""strata: a PySpark library for bronze, silver and gold rental-lakehouse tables.

Landed CSV feeds become Parquet bronze tables, typed silver snapshots, type 2
dimensions with repeatable surrogate keys, and a keys-only booking fact that
reports aggregate along the star. Every operator is a DataFrame -> DataFrame
function on stock Apache Spark.
"""
