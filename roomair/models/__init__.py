"""Machine learning jobs for sensor readings. Training and scoring both run on Spark."""
