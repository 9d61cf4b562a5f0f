"""Long-running jobs: ingest (messages to history), poll (pages to messages), export."""
