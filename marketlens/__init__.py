"""marketlens: housing-market sizing and sales prediction on Spark.

The library turns raw housing-market source tables (a brokerage sales export,
a place lookup, assessor parcels, building permits, price reports,
demographics, a household marketing file and small lookups) into one feature
row per market, then fits, diagnoses and compares linear and random-forest
models of the number of home sales per market.

Every step is a lazy DataFrame transformation or a Spark ML job; nothing runs
on import and no table passes through the driver.
"""

__all__ = ["params", "session"]
