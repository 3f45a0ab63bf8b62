"""Reading, ingesting, merging and publishing the feed tables."""
