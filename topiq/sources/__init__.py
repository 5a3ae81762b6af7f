"""Sources: message archives, topics, landed files and in-memory lists."""
