"""Multi-step batch jobs that write to a store."""
