"""Readers for dump folders, the blacklist file and the progress tables."""
