"""Curation of messy file extracts into analytical tables on Spark."""
