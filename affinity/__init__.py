"""affinity: recommendation and propensity analytics on Spark DataFrames.

The package turns raw route-rating logs and member condition matrices into
long rating and flag tables, splits them reproducibly, scores unseen cells
with inverse-frequency neighbourhoods and factor models, and evaluates the
scores with RMSE, ROC curves and AUC.  Every operator takes and returns
Spark DataFrames; the work runs as Spark jobs (scans, joins, aggregations,
windows, pyspark.ml ALS), never on the driver.

Layout:
    sources/    table readers with schema checks, CSV writers and readers
    functions/  column expressions (split digits, titles, rates)
    operators/  DataFrame -> DataFrame building blocks
    plans/      the named jobs, each a function of (spark, tables_dir)
    streaming/  Structured Streaming ingest and rolling counts
"""

__version__ = "0.1.0"
