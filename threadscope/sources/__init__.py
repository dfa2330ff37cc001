"""Table readers, JSON Lines parsing with quarantine, and result and archive writers."""
