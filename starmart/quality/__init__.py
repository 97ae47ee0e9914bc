"""Data quality: pre-refresh staging checks and profiling, and post-refresh audits."""
