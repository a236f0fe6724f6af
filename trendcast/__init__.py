"""trendcast: price-series cleaning, technical indicators and next-day direction
classification on Spark.

The package is a set of DataFrame-to-DataFrame functions that chain with
``DataFrame.transform``:

* ``sources``    -- declared-schema readers and writers for landed export lines,
                    clean price tables, forecast logs and run configurations.
* ``functions``  -- column expressions: locale-aware number and date parsing,
                    arrows, date and percentage formatting.
* ``operators``  -- the relational building blocks: series reduction,
                    rolling indicators, holdout splits, scaling, metrics,
                    model fitting and scoring, search bookkeeping.
* ``plans``      -- end-to-end jobs built from the operators, each a function of
                    ``(spark, table_dir)`` returning a DataFrame.
* ``streaming``  -- Structured Streaming jobs that keep the price table, the
                    feature table and forecast accuracy current.
"""

__version__ = "0.1.0"
