"""Entry points that read from and write to storage."""
