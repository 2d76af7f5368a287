"""Jobs that learn from past behaviour: predictions, recommendations and segments."""
