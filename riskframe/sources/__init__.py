"""Readers and writers for the ledger, scoring requests, data dictionary and run log."""
