"""Streaming pickup of landed schedule pages."""
