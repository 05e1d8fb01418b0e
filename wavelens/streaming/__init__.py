"""Structured Streaming jobs driven by the delivery log: each newly logged file is harmonised
and counted as it arrives, exactly once across restarts."""
