"""End-to-end queries and jobs: gold table and ingestion, training and gate, scoring, monitoring, exploration, models, quality."""
