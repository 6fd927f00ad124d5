"""Process many requests for subsets of the release in a single run."""
