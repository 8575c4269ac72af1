"""Medical appointment no-show analysis and prediction."""
