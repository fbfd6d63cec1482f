"""Transforms raw listings into the cleaned, unscaled table used by all downstream jobs."""
