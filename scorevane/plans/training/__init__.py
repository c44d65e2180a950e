"""Train/test splitting and random forest training, evaluation and inference."""
