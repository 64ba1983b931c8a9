"""Traffic and road safety: congestion from sensors, risk from accident reports, and a severity model."""
