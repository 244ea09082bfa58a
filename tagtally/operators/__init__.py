"""DataFrame-to-DataFrame operators: feed checks, tag counts, messages, counters."""
