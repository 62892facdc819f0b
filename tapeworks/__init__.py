"""tapeworks: market-data analytics on Spark.

Loads one-minute cash and futures bars and end-of-day exchange reports into keyed
tables, computes volume-spike, absorption and open-interest signals against rolling
baselines, rolls them into a daily feature table, and reports on freshness and
replication. Every operator is a ``DataFrame -> DataFrame`` function.
"""

__version__ = "0.1.0"
