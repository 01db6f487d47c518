"""DataFrame transformations for cleansing and analytics, and their shared building blocks."""
