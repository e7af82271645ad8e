"""Valuation of archived donations under each matching policy, and each policy's coverage gaps."""
