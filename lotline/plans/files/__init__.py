"""File import and export jobs for listings and feature vectors."""
