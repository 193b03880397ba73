"""Operators that turn a crawl into training data: URL rules, quality and toxicity
scores, near-duplicate classes, benchmark overlaps, fingerprints, language-model scores,
shards, packed sequences and formatted conversations."""
