"""sparecast: backtesting spare-part demand forecasts on Spark.

From a ledger of stock movements it selects a cohort of parts, builds
de-duplicated, gap-free daily consumption series, runs forecasting models on
every part in parallel, totals forecasts and actual consumption over 30, 60
and 90 days, and scores the models against a stored baseline with R².
"""

__version__ = "0.1.0"
