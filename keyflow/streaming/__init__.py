"""Structured Streaming sources, per-batch and stateful operators, and the offset-ledger consumer."""
