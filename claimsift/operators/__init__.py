"""Join, window, ranking and search operators that stay exact and parallel under heavy key skew."""
