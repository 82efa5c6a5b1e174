"""vitrina: retail analytics on Spark.

Builds a star schema (eleven dimensions, three facts) from an e-commerce back-office
extract and answers business questions on it with DataFrame jobs: cube operations,
balanced-scorecard KPIs, web and search funnels, context tables, client segmentation,
sales regression and many-series forecasting.
"""

__version__ = "0.1.0"
