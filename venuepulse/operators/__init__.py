"""DataFrame-to-DataFrame operators of the check-in service."""
