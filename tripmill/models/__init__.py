"""Statistical models and graph metrics, each computed from aggregates of the trip data."""
