"""Review sources: stored tables, JSON Lines dumps and live or recorded feeds."""
