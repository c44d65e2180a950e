"""Score driver analysis: data profiling, correlations, the additive model and driver ranking."""
