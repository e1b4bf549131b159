"""Reusable relational operators, written as DataFrame-to-DataFrame functions."""
