"""Survey responses and the side sources used to enrich them with features."""
