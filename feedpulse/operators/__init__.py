"""Report and analytics operators: functions from DataFrames to a DataFrame.

Inputs are the logs as returned by ``feedpulse.sources`` (receiver column named
``receiver_id``). No operator reads input tables or writes output tables. A few cut long
or branching plans by checkpointing a reduced intermediate to the shared checkpoint folder
(the contact graph's edge list per round, the per-user segment table, the per-day
forecast series), and the hot-key join brings at most ``max_hot_keys`` key values to the
driver; nothing else is collected.
"""
