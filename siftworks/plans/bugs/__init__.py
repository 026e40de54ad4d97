"""Bug report triage: corpus preparation, quality checks, text features and classifiers."""
