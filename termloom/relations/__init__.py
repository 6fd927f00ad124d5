"""Relationship graph jobs: named relations, groups, duplicate detection, PageRank and inference."""
