"""Revenue and customer analytics mart: discounts, margins, segments, retention and forecasts."""
