"""Exact and approximate maximum inner product search (MIPS)."""
