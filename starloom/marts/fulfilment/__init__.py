"""Order fulfilment mart: shipping and delivery lead times and completion rates."""
