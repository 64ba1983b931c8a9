"""Retail mart: sales by product, customer and location, and sales growth."""
