"""Bonus scheme analytics: cost reports, error detection and what-if analysis.

Parameters named ``bonus`` expect the output of
:func:`crewtally.operators.worker_days.worker_day_bonus`.
"""
