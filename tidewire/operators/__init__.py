"""DataFrame-to-DataFrame stages of the feed pipeline."""
