"""Structured Streaming jobs that process the exchange's live messages.

Messages are delivered at least once and may arrive hours late, and late data must not be dropped. A
watermark would drop it, and state without a watermark would grow unbounded. These jobs are
therefore stateless: each micro-batch appends its rows to a log and recomputes the dependent
results. Processing is idempotent, so a batch can safely be replayed after a restart.
"""
