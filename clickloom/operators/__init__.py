"""DataFrame-to-DataFrame operators of the clickstream domain."""
