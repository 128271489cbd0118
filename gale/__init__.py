"""gale: hourly wind-generation forecasting and monitoring over many series, on Spark.

Every operator is a DataFrame-to-DataFrame function keyed by series columns
(``area_code`` for the bundled workload). Jobs in :mod:`gale.plans` compose them
into ingestion, training, scoring and monitoring runs; :mod:`gale.streaming`
holds the Structured Streaming forms.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
