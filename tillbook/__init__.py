"""tillbook: e-commerce analytics and data-quality jobs on Spark DataFrames.

The package audits and cleans raw marketplace tables (orders, order lines,
products, sellers, users, web sessions and web events), builds typed facts
and stored marts (monthly topline, per-order facts, product and seller
units, customer summaries, cohorts, a calendar), scores customers into RFM
segments, flags order anomalies, reconciles marts against their sources and
produces the statistics and report datasets behind a sales dashboard.

Every operator is a plain function from DataFrames to a DataFrame, so the
whole chain stays one lazy logical plan for Catalyst to optimise.
"""

__version__ = "0.1.0"
