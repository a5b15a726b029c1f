"""Models for pressure profiles (k-means), the criticality index and demand trends."""
