"""Data operators: bar cleaning, baselines, signals, roll-ups and report loads."""
