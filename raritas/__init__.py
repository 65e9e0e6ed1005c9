"""raritas: a PySpark engine for a card catalog's data and rarity-model jobs.

The library turns raw printing records into a monitored rarity classifier:

* ``sources``   -- typed readers and writers (Parquet tables, JSON arrays, CSV
  round trips, published text tables and spreadsheet grids).
* ``functions`` -- ``Column`` expressions (name cleaning, URL extensions, word
  counts, list splitting, ordinal labels).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks: latest-version
  merges, taxonomy tagging, image-asset reconciliation, feature encoding,
  exact stratified splits, profiling statistics, scaling and metrics.
* ``ml``        -- MLlib training, model search, persistence and scoring.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``plans``     -- the jobs themselves, each a function of a SparkSession and
  the folder holding the input tables.

Everything runs as Spark jobs; only bounded results (a vocabulary, class
counts, column statistics) ever reach the Spark driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
