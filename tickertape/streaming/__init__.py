"""Structured Streaming versions of the cleaning, current-bar and yearly jobs.

Streams are chained like tables: the raw feed streams into the cleaned
table (a file sink with exactly-once commits), and the current-bar,
yearly-statistics, trend and late-row jobs each stream from that table with
their own checkpoint. Every job resumes from its checkpoint after a stop.
"""
