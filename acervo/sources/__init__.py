"""Readers, writers and storage conventions: extracts, text CSV, JSON records, fingerprints,
provenance, versioned snapshots and layers."""
