"""Training, scoring and evaluation of the random forests that predict accident risk."""
