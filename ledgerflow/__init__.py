"""ledgerflow: spending-ledger analytics on Spark DataFrames.

Cleans raw expense files, builds per-user ledgers, categorises and scores
expenses, summarises spending, forecasts budget depletion, recommends
allocations and maintains an alert log -- for many users at once.

Every operator is a ``DataFrame -> DataFrame`` function keyed by ``user_id``;
``ledgerflow.plans.jobs`` wires them to stored tables by folder.
"""

__version__ = "0.1.0"
