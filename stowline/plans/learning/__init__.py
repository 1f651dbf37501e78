"""Models that infer missing inventory data. Each is trained, saved and applied with MLlib."""
