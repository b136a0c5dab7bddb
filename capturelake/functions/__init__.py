"""Reusable column expressions (byte decoding, digests, names)."""
