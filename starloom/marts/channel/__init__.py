"""Channel sales mart: internet and reseller sales with conformed dimensions."""
