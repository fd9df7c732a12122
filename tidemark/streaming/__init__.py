"""Structured Streaming jobs: the tick lake, the live price feed and the news topic consumer."""
