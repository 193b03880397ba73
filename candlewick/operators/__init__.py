"""Row-level operators: cleaning, per-key picks, surrogate ids, lookup joins and
constraint counts."""
