"""Building blocks for jobs: data marts, their tables and views, and the warehouse that stores them."""
