"""dispatchlens: outreach-campaign data processing on Spark.

Cleans and profiles contact lists, plans daily batches within a quota, renders
messages, merges delivery outcomes into the contacts table and ledger, reconciles
logs and reports campaign results. Every operator is a function from DataFrames to
a DataFrame; only the jobs in ``dispatchlens.jobs`` and the streaming jobs write.
"""

__version__ = "0.1.0"
