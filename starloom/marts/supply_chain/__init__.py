"""Supply chain mart: demand, inventory and suppliers."""
