"""airlens: daily air-quality reports on Spark.

The package turns landed sensor-network data (a category catalog, a station
catalog, a series catalog and per-run-date readings batches) into clean typed
tables and three daily reports: the mean reading per station series, the
pollution per label city and pollutant, and the number of stations per
geocoded city.  Every operator is a ``DataFrame -> DataFrame`` function; the
run date ``ds`` is a column, so the same plan serves one day or a backfill.
The caller owns the ``SparkSession``; importing the package has no effects.
"""

__version__ = "0.1.0"
