"""Per-key time series models. Spark aggregates the facts to one short series per key and fits them in parallel."""
