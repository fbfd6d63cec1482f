"""Train/test splitting, feature scaling and vector assembly for the cleaned listings."""
