"""Scalar column functions: slots and stamps, time bounds, message codec."""
