"""Analysis of follower count trends over the snapshot history."""
