"""Structured Streaming jobs: running sales totals and shipment alerts that survive restarts."""
