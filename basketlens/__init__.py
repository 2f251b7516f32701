"""Customer analytics for e-commerce sales on Spark.

The package turns raw sales (a purchases table, landed text files or a
transaction topic) into recency / frequency / monetary profiles, trims
outliers with exact percentiles, segments customers with K-Means, scores
products with matrix-factorisation models, estimates churn, and publishes the
results as documents to a search index or as text files.

Layout:

* ``functions`` - column expressions shared by batch and streaming code.
* ``sources``   - readers and parsers for the shop's inputs.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs: training, train-or-load, publishing, loading.
* ``streaming`` - Structured Streaming queries over the same expressions.
* ``sinks``     - documents, the bulk index writer and text outputs.
* ``jobs``      - one callable per report, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
