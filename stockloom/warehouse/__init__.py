"""Build a fact table of signed stock events from the change feeds: staging, validation, dimensions and loading."""
