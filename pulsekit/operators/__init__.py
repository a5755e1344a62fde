"""DataFrame-to-DataFrame operators of the reports, alerts and their building blocks."""
