"""Models used in the study, and their run log."""
