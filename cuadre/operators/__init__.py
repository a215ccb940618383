"""DataFrame operators shared across jobs. Each stays parallel under heavy key skew."""
