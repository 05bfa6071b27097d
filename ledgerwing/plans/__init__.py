"""Multi-step batch jobs that validate their inputs, write results and are safe to rerun."""
