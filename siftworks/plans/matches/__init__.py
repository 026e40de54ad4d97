"""Tennis match prediction: point-in-time features, model families, selection and reports."""
