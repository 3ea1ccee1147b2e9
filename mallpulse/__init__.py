"""mallpulse: e-commerce clickstream and ad-click analytics on Spark.

Batch reports over a user action log (category rankings, session rankings,
page conversion, area product rankings) and streaming jobs over an ad-click
topic (abusive-clicker blacklist, daily counts, area top ads, last-hour
trend). Every job is a DataFrame / Spark SQL / Structured Streaming plan.
"""

__version__ = "0.1.0"
