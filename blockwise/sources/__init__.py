"""Readers for landed text lines and writers for ordered output."""
