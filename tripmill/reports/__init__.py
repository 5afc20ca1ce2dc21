"""Reports. Each takes a session and the raw dataset's folder, plus keyword arguments for what it asks."""
