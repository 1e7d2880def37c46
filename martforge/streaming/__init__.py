"""Structured Streaming jobs: the sales and customer feeds and the landing folder
read as streams of batches, with progress kept in checkpoints so a restarted
query neither repeats nor skips work."""
