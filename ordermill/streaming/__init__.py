"""Structured Streaming versions of the intake: files processed as they land.

Every stream keeps its progress and state in a checkpoint folder, so a
stopped query restarts where it left off.  Jobs here run a stream with the
available-now trigger (process what has landed, then stop), which is how a
scheduled catch-up or a test drives them; the same queries run continuously
with a processing-time trigger.
"""
