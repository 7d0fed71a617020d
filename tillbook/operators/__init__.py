"""DataFrame-to-DataFrame operators: typed views and facts, marts, RFM,
audits, cleaning rules, quality checks, statistics and report datasets."""
