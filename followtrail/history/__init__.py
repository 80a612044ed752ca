"""Snapshot history: leaderboard, lookups, exports, audits and table maintenance."""
