"""Per-task kernels that process one bounded block of texts or vectors."""
