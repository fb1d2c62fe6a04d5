"""DataFrame-to-DataFrame building blocks of the governed metrics service."""
