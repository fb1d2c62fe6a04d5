"""Readers, validated ingest, durable tables and exports."""
