"""Read-only analyses of the feed, the monitoring network and school exposure."""
