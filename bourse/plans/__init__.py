"""Composed jobs: the screen, per-request screens, loads and reports."""
