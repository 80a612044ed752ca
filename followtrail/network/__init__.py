"""Account relationships: mentions, shared pictures and links, and correlated follower changes."""
