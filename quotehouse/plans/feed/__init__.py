"""Reports on the feed itself: its API requests, response bodies and record contents."""
