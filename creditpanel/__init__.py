"""creditpanel: customer-history feature engineering and risk-ranking evaluation on Spark.

The package turns wide monthly statement tables into one model-ready row per
customer, fills gaps by random hot-deck imputation, selects stable features with
repeated recursive feature elimination over Spark ML random forests, and scores
default-risk rankings with the weighted Gini / top-4% capture metric.

Subpackages:

* ``sources``   -- table readers, typed CSV reading and writing, landing jobs.
* ``functions`` -- column expressions (NaN handling, half precision, dates, hashing).
* ``operators`` -- DataFrame -> DataFrame building blocks (profiles, ranking,
  imputation, sampling, metrics, feature selection, data-quality reports).
* ``plans``     -- end-to-end jobs that read a folder of tables and return results.
* ``streaming`` -- Structured Streaming versions of the landing and upkeep jobs.
"""

__version__ = "0.1.0"
