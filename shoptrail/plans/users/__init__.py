"""User profile, activity and retention analyses."""
