"""DataFrame operators of the credit model."""
