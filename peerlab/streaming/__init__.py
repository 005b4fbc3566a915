"""Structured Streaming jobs: incremental versions of the ledger, XP admission,
review commands, check outcomes and daily visitor counts."""
