"""Structured Streaming drivers for the ledger loads."""

from tierwise.streaming.ledger_stream import start_ledger_stream

__all__ = ["start_ledger_stream"]
