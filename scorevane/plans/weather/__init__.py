"""Transform raw JSON weather responses into features per region and month."""
