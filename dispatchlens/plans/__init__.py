"""Planning jobs: today's batch, message rendering."""
