"""Reports on songs, artists, listeners and sessions."""
