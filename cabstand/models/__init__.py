"""Training, scoring and versioning of trip-duration models."""
