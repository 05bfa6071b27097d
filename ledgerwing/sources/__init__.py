"""Source table readers and idempotent writers that make interrupted jobs safe to rerun."""
