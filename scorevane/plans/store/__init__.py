"""Object store plans: listings, manifests, table formats and tracked runs."""
