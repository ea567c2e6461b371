"""Table operations of the prediction jobs, each a DataFrame-to-DataFrame function."""
