"""News pipelines: collector output parsing, the link archive and article sentiment."""
