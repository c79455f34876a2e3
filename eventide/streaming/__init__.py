"""Structured Streaming jobs and helpers.

``landing``   exactly-once landing of records and typed tables, with quarantine
``tables``    durable result tables that later batches correct
``streak_tables``  activity windows, streaks and latest streaks per user
``compacted`` the newest record of each message key
``window_sums``  event-time window sums with lateness judged by arrival order
``pattern_tables``  matches of event sequences that late events correct
``landed``    streams evaluated by batch operators over landed rows, whatever the file order
``count_windows``  groups of n values per key, with unfinished groups kept between batches
``runner``    working folders, bounded runs and idempotent batch writes
"""
