"""wxframe: Spark jobs over daily weather-station observations.

The package turns yearly station files into one typed observation table,
cleans it with three quality rules and answers the usual climate questions:
yearly means and extremes, station rankings, medians, all-time records,
data-quality profiles, plus the raw-line map and key-count reduce jobs.

Every operator is a plain function from DataFrame to DataFrame built from
Spark's own expressions, so Catalyst can push filters into the Parquet scan,
prune columns and aggregate partially before each shuffle.
"""

__version__ = "0.1.0"
