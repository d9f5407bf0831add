"""DataFrame operators shared across jobs. Each stays parallel under key skew."""
