"""Multi-step jobs that end in a single commit: building the warehouse, recording a refresh, publishing reports."""
