"""Structured Streaming versions of the loads, models and checks.

These jobs must not drop late data, so a watermark can't be used to bound a state store. State is kept
in warehouse tables instead. Each micro-batch is reduced and merged idempotently into the affected files,
so results don't depend on arrival order, batch sizes or restarts.

Every job returns a ``DataStreamWriter``: set a trigger and start it, or pass it to ``batches.run_available_now``.
``streams.STREAMS`` lists the jobs with their inputs and outputs.
"""
