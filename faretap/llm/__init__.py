"""Training-text jobs: cleaning, deduplicating, scoring and mixing a document corpus."""
